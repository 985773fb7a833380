WITH
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts) WHERE rn = 1)
SELECT campaign AS calls, contact, count(*) AS contacts, count(*) FILTER (WHERE y = 1) AS subscribed, count(*) FILTER (WHERE y = 1) / count(*) AS rate FROM cur GROUP BY campaign, contact
