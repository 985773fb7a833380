WITH
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts) WHERE rn = 1),
per AS (SELECT campaign_id, count(*) AS calls, count(*) FILTER (WHERE y = 1) AS subscriptions FROM cur GROUP BY campaign_id)
SELECT coalesce(p.campaign_id, c.campaign_id) AS campaign_id, c.name, c.budget, coalesce(calls, 0) AS calls, coalesce(subscriptions, 0) AS subscriptions, subscriptions / calls AS subscriptions_per_call, CASE WHEN c.budget <> 0 THEN coalesce(subscriptions, 0) / c.budget END AS subscriptions_per_euro FROM per p FULL OUTER JOIN campaigns c ON p.campaign_id = c.campaign_id
