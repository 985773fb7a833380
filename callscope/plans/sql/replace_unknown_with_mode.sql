WITH
w AS (SELECT education AS v FROM contacts GROUP BY education ORDER BY count(*) DESC, education IS NULL, education LIMIT 1)
SELECT contact_id, loaded_at, CASE WHEN education = 'unknown' THEN (SELECT v FROM w) ELSE education END AS education FROM contacts
