WITH
freq AS (SELECT 'marital' AS col, "marital" AS v, count(*) AS n FROM contacts WHERE "marital" IS NOT NULL GROUP BY "marital"
UNION ALL
SELECT 'education' AS col, "education" AS v, count(*) AS n FROM contacts WHERE "education" IS NOT NULL GROUP BY "education"
UNION ALL
SELECT 'housing' AS col, "housing" AS v, count(*) AS n FROM contacts WHERE "housing" IS NOT NULL GROUP BY "housing"
UNION ALL
SELECT 'loan' AS col, "loan" AS v, count(*) AS n FROM contacts WHERE "loan" IS NOT NULL GROUP BY "loan"
UNION ALL
SELECT 'contact' AS col, "contact" AS v, count(*) AS n FROM contacts WHERE "contact" IS NOT NULL GROUP BY "contact"),
codes AS (SELECT col, v, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, v) - 1 AS DOUBLE) AS code FROM freq),
coded AS (SELECT t.*, k_marital.code AS marital_index, k_education.code AS education_index, k_housing.code AS housing_index, k_loan.code AS loan_index, k_contact.code AS contact_index FROM contacts t LEFT JOIN codes k_marital ON k_marital.col = 'marital' AND k_marital.v = t."marital" LEFT JOIN codes k_education ON k_education.col = 'education' AND k_education.v = t."education" LEFT JOIN codes k_housing ON k_housing.col = 'housing' AND k_housing.v = t."housing" LEFT JOIN codes k_loan ON k_loan.col = 'loan' AND k_loan.v = t."loan" LEFT JOIN codes k_contact ON k_contact.col = 'contact' AND k_contact.v = t."contact")
SELECT 'age' AS feature, CASE WHEN regr_sxx(y, "age") > 0 AND regr_syy(y, "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "age") / (sqrt(regr_sxx(y, "age")) * sqrt(regr_syy(y, "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS feature, CASE WHEN regr_sxx(y, "duration") > 0 AND regr_syy(y, "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "duration") / (sqrt(regr_sxx(y, "duration")) * sqrt(regr_syy(y, "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS feature, CASE WHEN regr_sxx(y, "campaign") > 0 AND regr_syy(y, "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "campaign") / (sqrt(regr_sxx(y, "campaign")) * sqrt(regr_syy(y, "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS feature, CASE WHEN regr_sxx(y, "pdays") > 0 AND regr_syy(y, "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "pdays") / (sqrt(regr_sxx(y, "pdays")) * sqrt(regr_syy(y, "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS feature, CASE WHEN regr_sxx(y, "previous") > 0 AND regr_syy(y, "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "previous") / (sqrt(regr_sxx(y, "previous")) * sqrt(regr_syy(y, "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS feature, CASE WHEN regr_sxx(y, "emp_var_rate") > 0 AND regr_syy(y, "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "emp_var_rate") / (sqrt(regr_sxx(y, "emp_var_rate")) * sqrt(regr_syy(y, "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS feature, CASE WHEN regr_sxx(y, "cons_price_idx") > 0 AND regr_syy(y, "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "cons_price_idx") / (sqrt(regr_sxx(y, "cons_price_idx")) * sqrt(regr_syy(y, "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS feature, CASE WHEN regr_sxx(y, "cons_conf_idx") > 0 AND regr_syy(y, "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "cons_conf_idx") / (sqrt(regr_sxx(y, "cons_conf_idx")) * sqrt(regr_syy(y, "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS feature, CASE WHEN regr_sxx(y, "euribor3m") > 0 AND regr_syy(y, "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "euribor3m") / (sqrt(regr_sxx(y, "euribor3m")) * sqrt(regr_syy(y, "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS feature, CASE WHEN regr_sxx(y, "nr_employed") > 0 AND regr_syy(y, "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "nr_employed") / (sqrt(regr_sxx(y, "nr_employed")) * sqrt(regr_syy(y, "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS feature, CASE WHEN regr_sxx(y, "marital_index") > 0 AND regr_syy(y, "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "marital_index") / (sqrt(regr_sxx(y, "marital_index")) * sqrt(regr_syy(y, "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS feature, CASE WHEN regr_sxx(y, "education_index") > 0 AND regr_syy(y, "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "education_index") / (sqrt(regr_sxx(y, "education_index")) * sqrt(regr_syy(y, "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS feature, CASE WHEN regr_sxx(y, "housing_index") > 0 AND regr_syy(y, "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "housing_index") / (sqrt(regr_sxx(y, "housing_index")) * sqrt(regr_syy(y, "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS feature, CASE WHEN regr_sxx(y, "loan_index") > 0 AND regr_syy(y, "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "loan_index") / (sqrt(regr_sxx(y, "loan_index")) * sqrt(regr_syy(y, "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS feature, CASE WHEN regr_sxx(y, "contact_index") > 0 AND regr_syy(y, "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y, "contact_index") / (sqrt(regr_sxx(y, "contact_index")) * sqrt(regr_syy(y, "contact_index"))))) END AS corr FROM coded
