WITH
m AS (SELECT avg("age") AS "age", avg("duration") AS "duration", avg("campaign") AS "campaign", avg("pdays") AS "pdays", avg("previous") AS "previous", avg("emp_var_rate") AS "emp_var_rate", avg("cons_price_idx") AS "cons_price_idx", avg("cons_conf_idx") AS "cons_conf_idx", avg("euribor3m") AS "euribor3m", avg("nr_employed") AS "nr_employed" FROM contacts)
SELECT contact_id, loaded_at, coalesce(CAST("age" AS DOUBLE), (SELECT "age" FROM m)) AS "age", coalesce(CAST("duration" AS DOUBLE), (SELECT "duration" FROM m)) AS "duration", coalesce(CAST("campaign" AS DOUBLE), (SELECT "campaign" FROM m)) AS "campaign", coalesce(CAST("pdays" AS DOUBLE), (SELECT "pdays" FROM m)) AS "pdays", coalesce(CAST("previous" AS DOUBLE), (SELECT "previous" FROM m)) AS "previous", coalesce(CAST("emp_var_rate" AS DOUBLE), (SELECT "emp_var_rate" FROM m)) AS "emp_var_rate", coalesce(CAST("cons_price_idx" AS DOUBLE), (SELECT "cons_price_idx" FROM m)) AS "cons_price_idx", coalesce(CAST("cons_conf_idx" AS DOUBLE), (SELECT "cons_conf_idx" FROM m)) AS "cons_conf_idx", coalesce(CAST("euribor3m" AS DOUBLE), (SELECT "euribor3m" FROM m)) AS "euribor3m", coalesce(CAST("nr_employed" AS DOUBLE), (SELECT "nr_employed" FROM m)) AS "nr_employed" FROM contacts
