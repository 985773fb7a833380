SELECT 'age' AS "column", stddev_samp("age") AS stddev, count("age") AS n FROM contacts
UNION ALL
SELECT 'duration' AS "column", stddev_samp("duration") AS stddev, count("duration") AS n FROM contacts
UNION ALL
SELECT 'campaign' AS "column", stddev_samp("campaign") AS stddev, count("campaign") AS n FROM contacts
UNION ALL
SELECT 'pdays' AS "column", stddev_samp("pdays") AS stddev, count("pdays") AS n FROM contacts
UNION ALL
SELECT 'previous' AS "column", stddev_samp("previous") AS stddev, count("previous") AS n FROM contacts
UNION ALL
SELECT 'emp_var_rate' AS "column", stddev_samp("emp_var_rate") AS stddev, count("emp_var_rate") AS n FROM contacts
UNION ALL
SELECT 'cons_price_idx' AS "column", stddev_samp("cons_price_idx") AS stddev, count("cons_price_idx") AS n FROM contacts
UNION ALL
SELECT 'cons_conf_idx' AS "column", stddev_samp("cons_conf_idx") AS stddev, count("cons_conf_idx") AS n FROM contacts
UNION ALL
SELECT 'euribor3m' AS "column", stddev_samp("euribor3m") AS stddev, count("euribor3m") AS n FROM contacts
UNION ALL
SELECT 'nr_employed' AS "column", stddev_samp("nr_employed") AS stddev, count("nr_employed") AS n FROM contacts
