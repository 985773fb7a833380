SELECT 1 AS position, 'job' AS "column", count(*) FILTER (WHERE "job" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 2 AS position, 'marital' AS "column", count(*) FILTER (WHERE "marital" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 3 AS position, 'education' AS "column", count(*) FILTER (WHERE "education" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 4 AS position, 'default' AS "column", count(*) FILTER (WHERE "default" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 5 AS position, 'housing' AS "column", count(*) FILTER (WHERE "housing" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 6 AS position, 'loan' AS "column", count(*) FILTER (WHERE "loan" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 7 AS position, 'contact' AS "column", count(*) FILTER (WHERE "contact" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 8 AS position, 'month' AS "column", count(*) FILTER (WHERE "month" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 9 AS position, 'day_of_week' AS "column", count(*) FILTER (WHERE "day_of_week" = 'unknown') AS n FROM contacts
UNION ALL
SELECT 10 AS position, 'poutcome' AS "column", count(*) FILTER (WHERE "poutcome" = 'unknown') AS n FROM contacts
