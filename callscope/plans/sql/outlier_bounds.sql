SELECT 'age' AS "column", avg("age") AS mean, stddev_samp("age") AS stddev, avg("age") - 3 * stddev_samp("age") AS lower, avg("age") + 3 * stddev_samp("age") AS upper FROM contacts
UNION ALL
SELECT 'duration' AS "column", avg("duration") AS mean, stddev_samp("duration") AS stddev, avg("duration") - 3 * stddev_samp("duration") AS lower, avg("duration") + 3 * stddev_samp("duration") AS upper FROM contacts
UNION ALL
SELECT 'campaign' AS "column", avg("campaign") AS mean, stddev_samp("campaign") AS stddev, avg("campaign") - 3 * stddev_samp("campaign") AS lower, avg("campaign") + 3 * stddev_samp("campaign") AS upper FROM contacts
UNION ALL
SELECT 'pdays' AS "column", avg("pdays") AS mean, stddev_samp("pdays") AS stddev, avg("pdays") - 3 * stddev_samp("pdays") AS lower, avg("pdays") + 3 * stddev_samp("pdays") AS upper FROM contacts
UNION ALL
SELECT 'previous' AS "column", avg("previous") AS mean, stddev_samp("previous") AS stddev, avg("previous") - 3 * stddev_samp("previous") AS lower, avg("previous") + 3 * stddev_samp("previous") AS upper FROM contacts
UNION ALL
SELECT 'emp_var_rate' AS "column", avg("emp_var_rate") AS mean, stddev_samp("emp_var_rate") AS stddev, avg("emp_var_rate") - 3 * stddev_samp("emp_var_rate") AS lower, avg("emp_var_rate") + 3 * stddev_samp("emp_var_rate") AS upper FROM contacts
UNION ALL
SELECT 'cons_price_idx' AS "column", avg("cons_price_idx") AS mean, stddev_samp("cons_price_idx") AS stddev, avg("cons_price_idx") - 3 * stddev_samp("cons_price_idx") AS lower, avg("cons_price_idx") + 3 * stddev_samp("cons_price_idx") AS upper FROM contacts
UNION ALL
SELECT 'cons_conf_idx' AS "column", avg("cons_conf_idx") AS mean, stddev_samp("cons_conf_idx") AS stddev, avg("cons_conf_idx") - 3 * stddev_samp("cons_conf_idx") AS lower, avg("cons_conf_idx") + 3 * stddev_samp("cons_conf_idx") AS upper FROM contacts
UNION ALL
SELECT 'euribor3m' AS "column", avg("euribor3m") AS mean, stddev_samp("euribor3m") AS stddev, avg("euribor3m") - 3 * stddev_samp("euribor3m") AS lower, avg("euribor3m") + 3 * stddev_samp("euribor3m") AS upper FROM contacts
UNION ALL
SELECT 'nr_employed' AS "column", avg("nr_employed") AS mean, stddev_samp("nr_employed") AS stddev, avg("nr_employed") - 3 * stddev_samp("nr_employed") AS lower, avg("nr_employed") + 3 * stddev_samp("nr_employed") AS upper FROM contacts
