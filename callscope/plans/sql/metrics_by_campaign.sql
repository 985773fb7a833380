WITH
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts) WHERE rn = 1),
scored AS (SELECT s.contact_id, s.model_version, s.score, c.y, c.campaign_id, CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS prediction FROM (SELECT *, row_number() OVER (PARTITION BY contact_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn FROM campaign_scores) s JOIN cur c ON c.contact_id = s.contact_id WHERE s.rn = 1 AND s.score IS NOT NULL),
sel AS (SELECT * FROM scored),
cells AS (SELECT model_version, campaign_id, count(*) AS n, count(*) FILTER (WHERE prediction = 1 AND y = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND y = 0) AS fp, count(*) FILTER (WHERE prediction = 0 AND y = 0) AS tn, count(*) FILTER (WHERE prediction = 0 AND y = 1) AS fn FROM sel GROUP BY model_version, campaign_id),
rk AS (SELECT *, (rank() OVER (PARTITION BY model_version, campaign_id ORDER BY score) * 2 + count(*) OVER (PARTITION BY model_version, campaign_id, score) - 1) / 2.0 AS r FROM sel),
auc AS (SELECT model_version, campaign_id, count(*) AS n, count(*) FILTER (WHERE y = 1) AS positives, CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y = 0) > 0 THEN (sum(r) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0) / (CAST(count(*) FILTER (WHERE y = 1) AS DOUBLE) * count(*) FILTER (WHERE y = 0)) END AS auc FROM rk GROUP BY model_version, campaign_id)
SELECT cells.model_version, cells.campaign_id, cells.n, auc.positives, tp, fp, tn, fn, auc.auc FROM cells JOIN auc USING (model_version, campaign_id)
