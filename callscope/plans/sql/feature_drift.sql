WITH
cur AS (
  SELECT DISTINCT contact_id, contacted_at, duration, pdays, previous, emp_var_rate, cons_price_idx, euribor3m, nr_employed
  FROM contacts QUALIFY rank() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1),
long AS (
  SELECT f AS feature, CASE WHEN contacted_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00' THEN CAST(date_trunc('month', contacted_at) AS DATE) END AS month, x
  FROM (SELECT contacted_at, unnest([
    {'f': 'duration', 'x': CAST(duration AS DOUBLE)}, {'f': 'pdays', 'x': CAST(pdays AS DOUBLE)}, {'f': 'previous', 'x': CAST(previous AS DOUBLE)},
    {'f': 'emp_var_rate', 'x': emp_var_rate}, {'f': 'cons_price_idx', 'x': cons_price_idx}, {'f': 'euribor3m', 'x': euribor3m},
    {'f': 'nr_employed', 'x': nr_employed}], recursive := true) FROM cur)),
train AS (SELECT feature, count(*) AS train_rows, count(x) AS train_n FROM long WHERE month IS NULL GROUP BY feature),
months AS (SELECT feature, month, count(*) AS month_rows, count(x) AS n FROM long WHERE month IS NOT NULL GROUP BY feature, month),
points AS (SELECT DISTINCT feature, x FROM long WHERE x IS NOT NULL),
grid AS (
  SELECT m.feature, m.month, p.x, coalesce(o.c, 0) AS own, coalesce(t.c, 0) AS earlier
  FROM months m JOIN points p USING (feature)
  LEFT JOIN (SELECT feature, month, x, count(*) AS c FROM long WHERE month IS NOT NULL GROUP BY ALL) o ON o.feature = m.feature AND o.month = m.month AND o.x = p.x
  LEFT JOIN (SELECT feature, x, count(*) AS c FROM long WHERE month IS NULL GROUP BY ALL) t ON t.feature = m.feature AND t.x = p.x),
gaps AS (SELECT feature, month, abs(sum(own) OVER w / sum(own) OVER g - sum(earlier) OVER w / sum(earlier) OVER g) AS gap
  FROM grid WINDOW w AS (PARTITION BY feature, month ORDER BY x), g AS (PARTITION BY feature, month))
SELECT feature, month, n, train_n, 1 - n / month_rows AS null_rate, 1 - train_n / train_rows AS train_null_rate, max(gap) AS distance
FROM months JOIN train USING (feature) LEFT JOIN gaps USING (feature, month) GROUP BY ALL
