SELECT 'age' AS "column", avg("age") AS mean, count("age") AS n FROM contacts
UNION ALL
SELECT 'duration' AS "column", avg("duration") AS mean, count("duration") AS n FROM contacts
UNION ALL
SELECT 'campaign' AS "column", avg("campaign") AS mean, count("campaign") AS n FROM contacts
UNION ALL
SELECT 'pdays' AS "column", avg("pdays") AS mean, count("pdays") AS n FROM contacts
UNION ALL
SELECT 'previous' AS "column", avg("previous") AS mean, count("previous") AS n FROM contacts
UNION ALL
SELECT 'emp_var_rate' AS "column", avg("emp_var_rate") AS mean, count("emp_var_rate") AS n FROM contacts
UNION ALL
SELECT 'cons_price_idx' AS "column", avg("cons_price_idx") AS mean, count("cons_price_idx") AS n FROM contacts
UNION ALL
SELECT 'cons_conf_idx' AS "column", avg("cons_conf_idx") AS mean, count("cons_conf_idx") AS n FROM contacts
UNION ALL
SELECT 'euribor3m' AS "column", avg("euribor3m") AS mean, count("euribor3m") AS n FROM contacts
UNION ALL
SELECT 'nr_employed' AS "column", avg("nr_employed") AS mean, count("nr_employed") AS n FROM contacts
