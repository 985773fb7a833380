SELECT 'job' AS "column", count(*) AS rows, count(*) - count("job") AS nulls, count(*) FILTER (WHERE "job" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'marital' AS "column", count(*) AS rows, count(*) - count("marital") AS nulls, count(*) FILTER (WHERE "marital" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'education' AS "column", count(*) AS rows, count(*) - count("education") AS nulls, count(*) FILTER (WHERE "education" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'default' AS "column", count(*) AS rows, count(*) - count("default") AS nulls, count(*) FILTER (WHERE "default" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'housing' AS "column", count(*) AS rows, count(*) - count("housing") AS nulls, count(*) FILTER (WHERE "housing" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'loan' AS "column", count(*) AS rows, count(*) - count("loan") AS nulls, count(*) FILTER (WHERE "loan" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'contact' AS "column", count(*) AS rows, count(*) - count("contact") AS nulls, count(*) FILTER (WHERE "contact" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'month' AS "column", count(*) AS rows, count(*) - count("month") AS nulls, count(*) FILTER (WHERE "month" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'day_of_week' AS "column", count(*) AS rows, count(*) - count("day_of_week") AS nulls, count(*) FILTER (WHERE "day_of_week" = 'unknown') AS unknowns FROM contacts
UNION ALL
SELECT 'poutcome' AS "column", count(*) AS rows, count(*) - count("poutcome") AS nulls, count(*) FILTER (WHERE "poutcome" = 'unknown') AS unknowns FROM contacts
