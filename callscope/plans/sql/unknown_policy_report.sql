WITH
c1 AS (SELECT count(*) FILTER (WHERE "job" = 'unknown') AS n FROM contacts),
w1 AS (SELECT "job" AS v FROM contacts GROUP BY "job" ORDER BY count(*) DESC, "job" IS NULL, "job" LIMIT 1),
s1 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c1) >= 100 AND "job" = 'unknown' THEN (SELECT v FROM w1) ELSE "job" END AS "job") FROM contacts WHERE (SELECT n FROM c1) = 0 OR (SELECT n FROM c1) >= 100 OR "job" <> 'unknown'),
c2 AS (SELECT count(*) FILTER (WHERE "marital" = 'unknown') AS n FROM s1),
w2 AS (SELECT "marital" AS v FROM s1 GROUP BY "marital" ORDER BY count(*) DESC, "marital" IS NULL, "marital" LIMIT 1),
s2 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c2) >= 100 AND "marital" = 'unknown' THEN (SELECT v FROM w2) ELSE "marital" END AS "marital") FROM s1 WHERE (SELECT n FROM c2) = 0 OR (SELECT n FROM c2) >= 100 OR "marital" <> 'unknown'),
c3 AS (SELECT count(*) FILTER (WHERE "education" = 'unknown') AS n FROM s2),
w3 AS (SELECT "education" AS v FROM s2 GROUP BY "education" ORDER BY count(*) DESC, "education" IS NULL, "education" LIMIT 1),
s3 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c3) >= 100 AND "education" = 'unknown' THEN (SELECT v FROM w3) ELSE "education" END AS "education") FROM s2 WHERE (SELECT n FROM c3) = 0 OR (SELECT n FROM c3) >= 100 OR "education" <> 'unknown'),
c4 AS (SELECT count(*) FILTER (WHERE "default" = 'unknown') AS n FROM s3),
w4 AS (SELECT "default" AS v FROM s3 GROUP BY "default" ORDER BY count(*) DESC, "default" IS NULL, "default" LIMIT 1),
s4 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c4) >= 100 AND "default" = 'unknown' THEN (SELECT v FROM w4) ELSE "default" END AS "default") FROM s3 WHERE (SELECT n FROM c4) = 0 OR (SELECT n FROM c4) >= 100 OR "default" <> 'unknown'),
c5 AS (SELECT count(*) FILTER (WHERE "housing" = 'unknown') AS n FROM s4),
w5 AS (SELECT "housing" AS v FROM s4 GROUP BY "housing" ORDER BY count(*) DESC, "housing" IS NULL, "housing" LIMIT 1),
s5 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c5) >= 100 AND "housing" = 'unknown' THEN (SELECT v FROM w5) ELSE "housing" END AS "housing") FROM s4 WHERE (SELECT n FROM c5) = 0 OR (SELECT n FROM c5) >= 100 OR "housing" <> 'unknown'),
c6 AS (SELECT count(*) FILTER (WHERE "loan" = 'unknown') AS n FROM s5),
w6 AS (SELECT "loan" AS v FROM s5 GROUP BY "loan" ORDER BY count(*) DESC, "loan" IS NULL, "loan" LIMIT 1),
s6 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c6) >= 100 AND "loan" = 'unknown' THEN (SELECT v FROM w6) ELSE "loan" END AS "loan") FROM s5 WHERE (SELECT n FROM c6) = 0 OR (SELECT n FROM c6) >= 100 OR "loan" <> 'unknown'),
c7 AS (SELECT count(*) FILTER (WHERE "contact" = 'unknown') AS n FROM s6),
w7 AS (SELECT "contact" AS v FROM s6 GROUP BY "contact" ORDER BY count(*) DESC, "contact" IS NULL, "contact" LIMIT 1),
s7 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c7) >= 100 AND "contact" = 'unknown' THEN (SELECT v FROM w7) ELSE "contact" END AS "contact") FROM s6 WHERE (SELECT n FROM c7) = 0 OR (SELECT n FROM c7) >= 100 OR "contact" <> 'unknown'),
c8 AS (SELECT count(*) FILTER (WHERE "month" = 'unknown') AS n FROM s7),
w8 AS (SELECT "month" AS v FROM s7 GROUP BY "month" ORDER BY count(*) DESC, "month" IS NULL, "month" LIMIT 1),
s8 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c8) >= 100 AND "month" = 'unknown' THEN (SELECT v FROM w8) ELSE "month" END AS "month") FROM s7 WHERE (SELECT n FROM c8) = 0 OR (SELECT n FROM c8) >= 100 OR "month" <> 'unknown'),
c9 AS (SELECT count(*) FILTER (WHERE "day_of_week" = 'unknown') AS n FROM s8),
w9 AS (SELECT "day_of_week" AS v FROM s8 GROUP BY "day_of_week" ORDER BY count(*) DESC, "day_of_week" IS NULL, "day_of_week" LIMIT 1),
s9 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c9) >= 100 AND "day_of_week" = 'unknown' THEN (SELECT v FROM w9) ELSE "day_of_week" END AS "day_of_week") FROM s8 WHERE (SELECT n FROM c9) = 0 OR (SELECT n FROM c9) >= 100 OR "day_of_week" <> 'unknown'),
c10 AS (SELECT count(*) FILTER (WHERE "poutcome" = 'unknown') AS n FROM s9),
w10 AS (SELECT "poutcome" AS v FROM s9 GROUP BY "poutcome" ORDER BY count(*) DESC, "poutcome" IS NULL, "poutcome" LIMIT 1),
s10 AS (SELECT * REPLACE (CASE WHEN (SELECT n FROM c10) >= 100 AND "poutcome" = 'unknown' THEN (SELECT v FROM w10) ELSE "poutcome" END AS "poutcome") FROM s9 WHERE (SELECT n FROM c10) = 0 OR (SELECT n FROM c10) >= 100 OR "poutcome" <> 'unknown')
SELECT 1 AS position, 'job' AS "column", (SELECT n FROM c1) AS unknown_count, CASE WHEN (SELECT n FROM c1) = 0 THEN 'none' WHEN (SELECT n FROM c1) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c1) >= 100 THEN (SELECT v FROM w1) END AS replacement, (SELECT count(*) FROM s1) AS rows_after
UNION ALL
SELECT 2 AS position, 'marital' AS "column", (SELECT n FROM c2) AS unknown_count, CASE WHEN (SELECT n FROM c2) = 0 THEN 'none' WHEN (SELECT n FROM c2) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c2) >= 100 THEN (SELECT v FROM w2) END AS replacement, (SELECT count(*) FROM s2) AS rows_after
UNION ALL
SELECT 3 AS position, 'education' AS "column", (SELECT n FROM c3) AS unknown_count, CASE WHEN (SELECT n FROM c3) = 0 THEN 'none' WHEN (SELECT n FROM c3) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c3) >= 100 THEN (SELECT v FROM w3) END AS replacement, (SELECT count(*) FROM s3) AS rows_after
UNION ALL
SELECT 4 AS position, 'default' AS "column", (SELECT n FROM c4) AS unknown_count, CASE WHEN (SELECT n FROM c4) = 0 THEN 'none' WHEN (SELECT n FROM c4) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c4) >= 100 THEN (SELECT v FROM w4) END AS replacement, (SELECT count(*) FROM s4) AS rows_after
UNION ALL
SELECT 5 AS position, 'housing' AS "column", (SELECT n FROM c5) AS unknown_count, CASE WHEN (SELECT n FROM c5) = 0 THEN 'none' WHEN (SELECT n FROM c5) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c5) >= 100 THEN (SELECT v FROM w5) END AS replacement, (SELECT count(*) FROM s5) AS rows_after
UNION ALL
SELECT 6 AS position, 'loan' AS "column", (SELECT n FROM c6) AS unknown_count, CASE WHEN (SELECT n FROM c6) = 0 THEN 'none' WHEN (SELECT n FROM c6) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c6) >= 100 THEN (SELECT v FROM w6) END AS replacement, (SELECT count(*) FROM s6) AS rows_after
UNION ALL
SELECT 7 AS position, 'contact' AS "column", (SELECT n FROM c7) AS unknown_count, CASE WHEN (SELECT n FROM c7) = 0 THEN 'none' WHEN (SELECT n FROM c7) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c7) >= 100 THEN (SELECT v FROM w7) END AS replacement, (SELECT count(*) FROM s7) AS rows_after
UNION ALL
SELECT 8 AS position, 'month' AS "column", (SELECT n FROM c8) AS unknown_count, CASE WHEN (SELECT n FROM c8) = 0 THEN 'none' WHEN (SELECT n FROM c8) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c8) >= 100 THEN (SELECT v FROM w8) END AS replacement, (SELECT count(*) FROM s8) AS rows_after
UNION ALL
SELECT 9 AS position, 'day_of_week' AS "column", (SELECT n FROM c9) AS unknown_count, CASE WHEN (SELECT n FROM c9) = 0 THEN 'none' WHEN (SELECT n FROM c9) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c9) >= 100 THEN (SELECT v FROM w9) END AS replacement, (SELECT count(*) FROM s9) AS rows_after
UNION ALL
SELECT 10 AS position, 'poutcome' AS "column", (SELECT n FROM c10) AS unknown_count, CASE WHEN (SELECT n FROM c10) = 0 THEN 'none' WHEN (SELECT n FROM c10) < 100 THEN 'drop' ELSE 'replace' END AS action, CASE WHEN (SELECT n FROM c10) >= 100 THEN (SELECT v FROM w10) END AS replacement, (SELECT count(*) FROM s10) AS rows_after
