WITH
cur AS (SELECT DISTINCT contact_id, y FROM contacts QUALIFY rank() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1),
latest AS (SELECT * FROM campaign_scores QUALIFY row_number() OVER (PARTITION BY contact_id, model_version ORDER BY scored_at DESC, score_id DESC) = 1),
scored AS (SELECT model_version AS v, contact_id, score, y FROM latest JOIN cur USING (contact_id) WHERE score IS NOT NULL),
pairs AS (SELECT a.v AS one, b.v AS two, contact_id, a.y, a.score AS s0, b.score AS s1 FROM scored a JOIN scored b USING (contact_id) WHERE a.v <= b.v),
counted AS (
  SELECT *, count(*) OVER g AS n, sum(y) OVER g AS p,
    count(*) FILTER (WHERE y = 0) OVER (PARTITION BY one, two ORDER BY s0) - count(*) FILTER (WHERE y = 0) OVER (PARTITION BY one, two, s0) / 2 AS q0,
    count(*) FILTER (WHERE y = 0) OVER (PARTITION BY one, two ORDER BY s1) - count(*) FILTER (WHERE y = 0) OVER (PARTITION BY one, two, s1) / 2 AS q1,
    count(*) FILTER (WHERE y = 1) OVER (PARTITION BY one, two ORDER BY s0 DESC) - count(*) FILTER (WHERE y = 1) OVER (PARTITION BY one, two, s0) / 2 AS p0,
    count(*) FILTER (WHERE y = 1) OVER (PARTITION BY one, two ORDER BY s1 DESC) - count(*) FILTER (WHERE y = 1) OVER (PARTITION BY one, two, s1) / 2 AS p1
  FROM pairs WINDOW g AS (PARTITION BY one, two)),
placed AS (SELECT *, CASE WHEN y = 1 THEN q0 / (n - p) ELSE p0 / p END AS a, CASE WHEN one = two THEN 0 WHEN y = 1 THEN q1 / (n - p) ELSE p1 / p END AS b FROM counted),
report AS (
  SELECT one, two, count(*) AS n, sum(y) AS positives, avg(a) FILTER (WHERE y = 1) AS auc, avg(b) FILTER (WHERE y = 1) AS other_auc,
    1.96 * sqrt(var_samp(a - b) FILTER (WHERE y = 1) / sum(y) + var_samp(a - b) FILTER (WHERE y = 0) / sum(1 - y)) AS reach
  FROM placed GROUP BY one, two)
SELECT one AS model_version, CASE WHEN one < two THEN two END AS other, n, positives, auc, CASE WHEN one < two THEN other_auc END AS other_auc,
  auc - other_auc AS value, auc - other_auc - reach AS low, auc - other_auc + reach AS high
FROM report
