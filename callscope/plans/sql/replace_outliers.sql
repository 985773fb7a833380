WITH
o AS (SELECT avg("age") AS m_age, stddev_samp("age") AS s_age, avg("duration") AS m_duration, stddev_samp("duration") AS s_duration, avg("campaign") AS m_campaign, stddev_samp("campaign") AS s_campaign, avg("pdays") AS m_pdays, stddev_samp("pdays") AS s_pdays, avg("previous") AS m_previous, stddev_samp("previous") AS s_previous, avg("emp_var_rate") AS m_emp_var_rate, stddev_samp("emp_var_rate") AS s_emp_var_rate, avg("cons_price_idx") AS m_cons_price_idx, stddev_samp("cons_price_idx") AS s_cons_price_idx, avg("cons_conf_idx") AS m_cons_conf_idx, stddev_samp("cons_conf_idx") AS s_cons_conf_idx, avg("euribor3m") AS m_euribor3m, stddev_samp("euribor3m") AS s_euribor3m, avg("nr_employed") AS m_nr_employed, stddev_samp("nr_employed") AS s_nr_employed FROM contacts)
SELECT contact_id, loaded_at, CASE WHEN (SELECT s_age FROM o) IS NOT NULL AND ("age" < (SELECT m_age - 3 * s_age FROM o) OR "age" > (SELECT m_age + 3 * s_age FROM o)) THEN (SELECT m_age FROM o) ELSE CAST("age" AS DOUBLE) END AS "age", CASE WHEN (SELECT s_duration FROM o) IS NOT NULL AND ("duration" < (SELECT m_duration - 3 * s_duration FROM o) OR "duration" > (SELECT m_duration + 3 * s_duration FROM o)) THEN (SELECT m_duration FROM o) ELSE CAST("duration" AS DOUBLE) END AS "duration", CASE WHEN (SELECT s_campaign FROM o) IS NOT NULL AND ("campaign" < (SELECT m_campaign - 3 * s_campaign FROM o) OR "campaign" > (SELECT m_campaign + 3 * s_campaign FROM o)) THEN (SELECT m_campaign FROM o) ELSE CAST("campaign" AS DOUBLE) END AS "campaign", CASE WHEN (SELECT s_pdays FROM o) IS NOT NULL AND ("pdays" < (SELECT m_pdays - 3 * s_pdays FROM o) OR "pdays" > (SELECT m_pdays + 3 * s_pdays FROM o)) THEN (SELECT m_pdays FROM o) ELSE CAST("pdays" AS DOUBLE) END AS "pdays", CASE WHEN (SELECT s_previous FROM o) IS NOT NULL AND ("previous" < (SELECT m_previous - 3 * s_previous FROM o) OR "previous" > (SELECT m_previous + 3 * s_previous FROM o)) THEN (SELECT m_previous FROM o) ELSE CAST("previous" AS DOUBLE) END AS "previous", CASE WHEN (SELECT s_emp_var_rate FROM o) IS NOT NULL AND ("emp_var_rate" < (SELECT m_emp_var_rate - 3 * s_emp_var_rate FROM o) OR "emp_var_rate" > (SELECT m_emp_var_rate + 3 * s_emp_var_rate FROM o)) THEN (SELECT m_emp_var_rate FROM o) ELSE CAST("emp_var_rate" AS DOUBLE) END AS "emp_var_rate", CASE WHEN (SELECT s_cons_price_idx FROM o) IS NOT NULL AND ("cons_price_idx" < (SELECT m_cons_price_idx - 3 * s_cons_price_idx FROM o) OR "cons_price_idx" > (SELECT m_cons_price_idx + 3 * s_cons_price_idx FROM o)) THEN (SELECT m_cons_price_idx FROM o) ELSE CAST("cons_price_idx" AS DOUBLE) END AS "cons_price_idx", CASE WHEN (SELECT s_cons_conf_idx FROM o) IS NOT NULL AND ("cons_conf_idx" < (SELECT m_cons_conf_idx - 3 * s_cons_conf_idx FROM o) OR "cons_conf_idx" > (SELECT m_cons_conf_idx + 3 * s_cons_conf_idx FROM o)) THEN (SELECT m_cons_conf_idx FROM o) ELSE CAST("cons_conf_idx" AS DOUBLE) END AS "cons_conf_idx", CASE WHEN (SELECT s_euribor3m FROM o) IS NOT NULL AND ("euribor3m" < (SELECT m_euribor3m - 3 * s_euribor3m FROM o) OR "euribor3m" > (SELECT m_euribor3m + 3 * s_euribor3m FROM o)) THEN (SELECT m_euribor3m FROM o) ELSE CAST("euribor3m" AS DOUBLE) END AS "euribor3m", CASE WHEN (SELECT s_nr_employed FROM o) IS NOT NULL AND ("nr_employed" < (SELECT m_nr_employed - 3 * s_nr_employed FROM o) OR "nr_employed" > (SELECT m_nr_employed + 3 * s_nr_employed FROM o)) THEN (SELECT m_nr_employed FROM o) ELSE CAST("nr_employed" AS DOUBLE) END AS "nr_employed" FROM contacts
