SELECT y, count(*) AS n FROM contacts GROUP BY y
