WITH
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts) WHERE rn = 1),
per AS (SELECT campaign_id, count(*) AS contacts, count(*) FILTER (WHERE y = 1) AS subscribed FROM cur GROUP BY campaign_id)
SELECT coalesce(p.campaign_id, c.campaign_id) AS campaign_id, c.name, coalesce(p.contacts, 0) AS contacts, coalesce(p.subscribed, 0) AS subscribed, CASE WHEN coalesce(p.contacts, 0) > 0 THEN CAST(p.subscribed AS DOUBLE) / p.contacts END AS rate FROM per p FULL OUTER JOIN campaigns c ON p.campaign_id = c.campaign_id
