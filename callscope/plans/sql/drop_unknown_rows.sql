SELECT * FROM contacts WHERE marital <> 'unknown'
