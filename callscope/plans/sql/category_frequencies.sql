SELECT 'marital' AS "column", "marital" AS value, count(*) AS n FROM contacts GROUP BY "marital"
UNION ALL
SELECT 'education' AS "column", "education" AS value, count(*) AS n FROM contacts GROUP BY "education"
UNION ALL
SELECT 'default' AS "column", "default" AS value, count(*) AS n FROM contacts GROUP BY "default"
UNION ALL
SELECT 'housing' AS "column", "housing" AS value, count(*) AS n FROM contacts GROUP BY "housing"
UNION ALL
SELECT 'loan' AS "column", "loan" AS value, count(*) AS n FROM contacts GROUP BY "loan"
UNION ALL
SELECT 'contact' AS "column", "contact" AS value, count(*) AS n FROM contacts GROUP BY "contact"
UNION ALL
SELECT 'poutcome' AS "column", "poutcome" AS value, count(*) AS n FROM contacts GROUP BY "poutcome"
