WITH
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts) WHERE rn = 1),
scored AS (SELECT s.contact_id, s.model_version, s.score, c.y, c.campaign_id, CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS prediction FROM (SELECT *, row_number() OVER (PARTITION BY contact_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn FROM campaign_scores) s JOIN cur c ON c.contact_id = s.contact_id WHERE s.rn = 1 AND s.score IS NOT NULL),
sel AS (SELECT * FROM scored WHERE model_version = 'resp_v2'),
cells AS (SELECT count(*) AS n, count(*) FILTER (WHERE prediction = 1 AND y = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND y = 0) AS fp, count(*) FILTER (WHERE prediction = 0 AND y = 0) AS tn, count(*) FILTER (WHERE prediction = 0 AND y = 1) AS fn FROM sel),
ratios AS (SELECT *, CASE WHEN n > 0 THEN CAST(tp + tn AS DOUBLE) / n END AS accuracy, CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS "precision", CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall FROM cells),
m AS (SELECT *, CASE WHEN "precision" + recall > 0 THEN 2 * "precision" * recall / ("precision" + recall) END AS f1 FROM ratios)
SELECT accuracy FROM m
