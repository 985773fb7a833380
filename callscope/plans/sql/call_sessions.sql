WITH
cur AS (SELECT DISTINCT contact_id, client_id, contacted_at, y FROM contacts QUALIFY rank() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1),
gaps AS (SELECT *, epoch_us(contacted_at) - epoch_us(lag(contacted_at) OVER (PARTITION BY client_id ORDER BY contacted_at, contact_id)) AS gap FROM cur),
placed AS (
  SELECT *, sum(CASE WHEN gap <= 2592000000000 THEN 0 ELSE 1 END) OVER (PARTITION BY client_id ORDER BY contacted_at, contact_id ROWS UNBOUNDED PRECEDING) AS place
  FROM gaps),
first_success AS (SELECT client_id, place, min(contacted_at) FILTER (WHERE y = 1) AS success FROM placed GROUP BY ALL)
SELECT client_id, min(contacted_at) AS first_call, max(contacted_at) AS last_call, count(*) AS calls, sum(y) AS subscribed,
  CASE WHEN any_value(success) IS NOT NULL THEN count(*) FILTER (WHERE contacted_at <= success) END AS calls_to_subscription
FROM placed JOIN first_success USING (client_id, place) GROUP BY client_id, place
