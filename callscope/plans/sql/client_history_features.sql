WITH
current_row AS (SELECT DISTINCT contact_id, client_id, contacted_at AS t FROM contacts QUALIFY rank() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1),
known AS (
  SELECT c.contact_id, k.contact_id AS other, max(k.loaded_at) AS loaded_at
  FROM current_row c JOIN contacts k ON k.client_id = c.client_id AND k.contact_id <> c.contact_id AND k.contacted_at < c.t AND k.loaded_at < c.t
  GROUP BY ALL),
seen AS (
  SELECT n.contact_id, count(*) AS calls, sum(v.y) AS subscriptions, max(v.contacted_at) AS last
  FROM known n JOIN (SELECT DISTINCT contact_id, loaded_at, contacted_at, y FROM contacts) v ON v.contact_id = n.other AND v.loaded_at = n.loaded_at
  GROUP BY ALL)
SELECT contact_id, client_id, coalesce(calls, 0) AS earlier_calls, coalesce(subscriptions, 0) AS earlier_subscriptions,
  CAST(floor((epoch_us(t) - epoch_us(last)) / 86400000000) AS INTEGER) AS days_since_last
FROM current_row LEFT JOIN seen USING (contact_id)
