WITH
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts) WHERE rn = 1),
scored AS (SELECT s.model_version, s.score, c.y, c.campaign_id, CAST(date_trunc('month', c.contacted_at) AS DATE) AS month FROM (SELECT *, row_number() OVER (PARTITION BY contact_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn FROM campaign_scores) s JOIN cur c ON c.contact_id = s.contact_id WHERE s.rn = 1 AND s.score IS NOT NULL),
rk AS (SELECT *, (rank() OVER (PARTITION BY model_version, campaign_id, month ORDER BY score) * 2 + count(*) OVER (PARTITION BY model_version, campaign_id, month, score) - 1) / 2.0 AS r FROM scored),
g AS (SELECT model_version, campaign_id, month, count(*) AS n, count(*) FILTER (WHERE y = 1) AS positives, avg(score) AS mean_score, sum(r) FILTER (WHERE y = 1) AS rank_sum FROM rk GROUP BY model_version, campaign_id, month)
SELECT model_version, campaign_id, month, n, positives, mean_score, CAST(positives AS DOUBLE) / n AS subscription_rate, mean_score - CAST(positives AS DOUBLE) / n AS calibration_gap,
       CASE WHEN positives > 0 AND positives < n THEN (rank_sum - positives * (positives + 1) / 2.0) / (CAST(positives AS DOUBLE) * (n - positives)) END AS auc
FROM g
