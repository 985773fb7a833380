SELECT count(*) AS n FROM contacts
