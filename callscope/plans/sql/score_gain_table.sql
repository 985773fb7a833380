WITH
cur AS (SELECT DISTINCT contact_id, y FROM contacts QUALIFY rank() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1),
latest AS (SELECT * FROM campaign_scores QUALIFY row_number() OVER (PARTITION BY contact_id, model_version ORDER BY scored_at DESC, score_id DESC) = 1),
scored AS (SELECT model_version, contact_id, score, y FROM latest JOIN cur USING (contact_id) WHERE score IS NOT NULL),
placed AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY model_version ORDER BY score DESC, contact_id) - 1) * 10 // count(*) OVER (PARTITION BY model_version) + 1 AS INTEGER) AS tenth,
    avg(y) OVER (PARTITION BY model_version) AS overall, sum(y) OVER (PARTITION BY model_version) AS total
  FROM scored),
tenths AS (SELECT model_version, tenth, count(*) AS n, sum(y) AS positives, min(score) AS min_score, avg(y) AS rate, any_value(overall) AS overall, any_value(total) AS total FROM placed GROUP BY ALL)
SELECT model_version, tenth, n, positives, min_score, rate, CASE WHEN total > 0 THEN rate / overall END AS lift,
  CASE WHEN total > 0 THEN sum(positives) OVER (PARTITION BY model_version ORDER BY tenth) / total END AS captured
FROM tenths
