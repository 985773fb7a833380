WITH
vals AS (SELECT 'age' AS "column", CAST("age" AS DOUBLE) AS x FROM contacts WHERE "age" IS NOT NULL AND NOT isnan(CAST("age" AS DOUBLE))
UNION ALL
SELECT 'duration' AS "column", CAST("duration" AS DOUBLE) AS x FROM contacts WHERE "duration" IS NOT NULL AND NOT isnan(CAST("duration" AS DOUBLE))
UNION ALL
SELECT 'campaign' AS "column", CAST("campaign" AS DOUBLE) AS x FROM contacts WHERE "campaign" IS NOT NULL AND NOT isnan(CAST("campaign" AS DOUBLE))
UNION ALL
SELECT 'pdays' AS "column", CAST("pdays" AS DOUBLE) AS x FROM contacts WHERE "pdays" IS NOT NULL AND NOT isnan(CAST("pdays" AS DOUBLE))
UNION ALL
SELECT 'previous' AS "column", CAST("previous" AS DOUBLE) AS x FROM contacts WHERE "previous" IS NOT NULL AND NOT isnan(CAST("previous" AS DOUBLE))
UNION ALL
SELECT 'emp_var_rate' AS "column", CAST("emp_var_rate" AS DOUBLE) AS x FROM contacts WHERE "emp_var_rate" IS NOT NULL AND NOT isnan(CAST("emp_var_rate" AS DOUBLE))
UNION ALL
SELECT 'cons_price_idx' AS "column", CAST("cons_price_idx" AS DOUBLE) AS x FROM contacts WHERE "cons_price_idx" IS NOT NULL AND NOT isnan(CAST("cons_price_idx" AS DOUBLE))
UNION ALL
SELECT 'cons_conf_idx' AS "column", CAST("cons_conf_idx" AS DOUBLE) AS x FROM contacts WHERE "cons_conf_idx" IS NOT NULL AND NOT isnan(CAST("cons_conf_idx" AS DOUBLE))
UNION ALL
SELECT 'euribor3m' AS "column", CAST("euribor3m" AS DOUBLE) AS x FROM contacts WHERE "euribor3m" IS NOT NULL AND NOT isnan(CAST("euribor3m" AS DOUBLE))
UNION ALL
SELECT 'nr_employed' AS "column", CAST("nr_employed" AS DOUBLE) AS x FROM contacts WHERE "nr_employed" IS NOT NULL AND NOT isnan(CAST("nr_employed" AS DOUBLE))),
rng AS (SELECT "column", CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals GROUP BY "column"),
w AS (SELECT "column", lo, hi, (hi - lo) / 10 AS w FROM rng),
bins AS (SELECT w."column", CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS lower, CASE WHEN b.bin = 10 THEN hi ELSE lo + b.bin * w END AS upper FROM w, range(1, 11) b(bin)),
cnt AS (SELECT v."column", CAST(least(10, floor((v.x - w.lo) / w.w) + 1) AS INTEGER) AS bin, count(*) AS n FROM vals v JOIN w USING ("column") GROUP BY ALL)
SELECT b."column", b.bin, b.lower, b.upper, coalesce(c.n, 0) AS n FROM bins b LEFT JOIN cnt c USING ("column", bin)
