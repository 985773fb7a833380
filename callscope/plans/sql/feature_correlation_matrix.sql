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
SELECT 'y' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "y") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "y") > 0 AND regr_syy("age", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "y") / (sqrt(regr_sxx("age", "y")) * sqrt(regr_syy("age", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "y") > 0 AND regr_syy("marital_index", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "y") / (sqrt(regr_sxx("marital_index", "y")) * sqrt(regr_syy("marital_index", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "y") > 0 AND regr_syy("education_index", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "y") / (sqrt(regr_sxx("education_index", "y")) * sqrt(regr_syy("education_index", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "y") > 0 AND regr_syy("housing_index", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "y") / (sqrt(regr_sxx("housing_index", "y")) * sqrt(regr_syy("housing_index", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "y") > 0 AND regr_syy("loan_index", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "y") / (sqrt(regr_sxx("loan_index", "y")) * sqrt(regr_syy("loan_index", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "y") > 0 AND regr_syy("contact_index", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "y") / (sqrt(regr_sxx("contact_index", "y")) * sqrt(regr_syy("contact_index", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "y") > 0 AND regr_syy("duration", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "y") / (sqrt(regr_sxx("duration", "y")) * sqrt(regr_syy("duration", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "y") > 0 AND regr_syy("campaign", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "y") / (sqrt(regr_sxx("campaign", "y")) * sqrt(regr_syy("campaign", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "y") > 0 AND regr_syy("pdays", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "y") / (sqrt(regr_sxx("pdays", "y")) * sqrt(regr_syy("pdays", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "y") > 0 AND regr_syy("previous", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "y") / (sqrt(regr_sxx("previous", "y")) * sqrt(regr_syy("previous", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "y") > 0 AND regr_syy("emp_var_rate", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "y") / (sqrt(regr_sxx("emp_var_rate", "y")) * sqrt(regr_syy("emp_var_rate", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "y") > 0 AND regr_syy("cons_price_idx", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "y") / (sqrt(regr_sxx("cons_price_idx", "y")) * sqrt(regr_syy("cons_price_idx", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "y") > 0 AND regr_syy("cons_conf_idx", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "y") / (sqrt(regr_sxx("cons_conf_idx", "y")) * sqrt(regr_syy("cons_conf_idx", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "y") > 0 AND regr_syy("euribor3m", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "y") / (sqrt(regr_sxx("euribor3m", "y")) * sqrt(regr_syy("euribor3m", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'y' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "y") > 0 AND regr_syy("nr_employed", "y") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "y") / (sqrt(regr_sxx("nr_employed", "y")) * sqrt(regr_syy("nr_employed", "y"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "age") > 0 AND regr_syy("y", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "age") / (sqrt(regr_sxx("y", "age")) * sqrt(regr_syy("y", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "age") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "age") > 0 AND regr_syy("marital_index", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "age") / (sqrt(regr_sxx("marital_index", "age")) * sqrt(regr_syy("marital_index", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "age") > 0 AND regr_syy("education_index", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "age") / (sqrt(regr_sxx("education_index", "age")) * sqrt(regr_syy("education_index", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "age") > 0 AND regr_syy("housing_index", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "age") / (sqrt(regr_sxx("housing_index", "age")) * sqrt(regr_syy("housing_index", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "age") > 0 AND regr_syy("loan_index", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "age") / (sqrt(regr_sxx("loan_index", "age")) * sqrt(regr_syy("loan_index", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "age") > 0 AND regr_syy("contact_index", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "age") / (sqrt(regr_sxx("contact_index", "age")) * sqrt(regr_syy("contact_index", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "age") > 0 AND regr_syy("duration", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "age") / (sqrt(regr_sxx("duration", "age")) * sqrt(regr_syy("duration", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "age") > 0 AND regr_syy("campaign", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "age") / (sqrt(regr_sxx("campaign", "age")) * sqrt(regr_syy("campaign", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "age") > 0 AND regr_syy("pdays", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "age") / (sqrt(regr_sxx("pdays", "age")) * sqrt(regr_syy("pdays", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "age") > 0 AND regr_syy("previous", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "age") / (sqrt(regr_sxx("previous", "age")) * sqrt(regr_syy("previous", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "age") > 0 AND regr_syy("emp_var_rate", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "age") / (sqrt(regr_sxx("emp_var_rate", "age")) * sqrt(regr_syy("emp_var_rate", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "age") > 0 AND regr_syy("cons_price_idx", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "age") / (sqrt(regr_sxx("cons_price_idx", "age")) * sqrt(regr_syy("cons_price_idx", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "age") > 0 AND regr_syy("cons_conf_idx", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "age") / (sqrt(regr_sxx("cons_conf_idx", "age")) * sqrt(regr_syy("cons_conf_idx", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "age") > 0 AND regr_syy("euribor3m", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "age") / (sqrt(regr_sxx("euribor3m", "age")) * sqrt(regr_syy("euribor3m", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'age' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "age") > 0 AND regr_syy("nr_employed", "age") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "age") / (sqrt(regr_sxx("nr_employed", "age")) * sqrt(regr_syy("nr_employed", "age"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "marital_index") > 0 AND regr_syy("y", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "marital_index") / (sqrt(regr_sxx("y", "marital_index")) * sqrt(regr_syy("y", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "marital_index") > 0 AND regr_syy("age", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "marital_index") / (sqrt(regr_sxx("age", "marital_index")) * sqrt(regr_syy("age", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "marital_index") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "marital_index") > 0 AND regr_syy("education_index", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "marital_index") / (sqrt(regr_sxx("education_index", "marital_index")) * sqrt(regr_syy("education_index", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "marital_index") > 0 AND regr_syy("housing_index", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "marital_index") / (sqrt(regr_sxx("housing_index", "marital_index")) * sqrt(regr_syy("housing_index", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "marital_index") > 0 AND regr_syy("loan_index", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "marital_index") / (sqrt(regr_sxx("loan_index", "marital_index")) * sqrt(regr_syy("loan_index", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "marital_index") > 0 AND regr_syy("contact_index", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "marital_index") / (sqrt(regr_sxx("contact_index", "marital_index")) * sqrt(regr_syy("contact_index", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "marital_index") > 0 AND regr_syy("duration", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "marital_index") / (sqrt(regr_sxx("duration", "marital_index")) * sqrt(regr_syy("duration", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "marital_index") > 0 AND regr_syy("campaign", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "marital_index") / (sqrt(regr_sxx("campaign", "marital_index")) * sqrt(regr_syy("campaign", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "marital_index") > 0 AND regr_syy("pdays", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "marital_index") / (sqrt(regr_sxx("pdays", "marital_index")) * sqrt(regr_syy("pdays", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "marital_index") > 0 AND regr_syy("previous", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "marital_index") / (sqrt(regr_sxx("previous", "marital_index")) * sqrt(regr_syy("previous", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "marital_index") > 0 AND regr_syy("emp_var_rate", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "marital_index") / (sqrt(regr_sxx("emp_var_rate", "marital_index")) * sqrt(regr_syy("emp_var_rate", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "marital_index") > 0 AND regr_syy("cons_price_idx", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "marital_index") / (sqrt(regr_sxx("cons_price_idx", "marital_index")) * sqrt(regr_syy("cons_price_idx", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "marital_index") > 0 AND regr_syy("cons_conf_idx", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "marital_index") / (sqrt(regr_sxx("cons_conf_idx", "marital_index")) * sqrt(regr_syy("cons_conf_idx", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "marital_index") > 0 AND regr_syy("euribor3m", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "marital_index") / (sqrt(regr_sxx("euribor3m", "marital_index")) * sqrt(regr_syy("euribor3m", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'marital_index' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "marital_index") > 0 AND regr_syy("nr_employed", "marital_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "marital_index") / (sqrt(regr_sxx("nr_employed", "marital_index")) * sqrt(regr_syy("nr_employed", "marital_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "education_index") > 0 AND regr_syy("y", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "education_index") / (sqrt(regr_sxx("y", "education_index")) * sqrt(regr_syy("y", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "education_index") > 0 AND regr_syy("age", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "education_index") / (sqrt(regr_sxx("age", "education_index")) * sqrt(regr_syy("age", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "education_index") > 0 AND regr_syy("marital_index", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "education_index") / (sqrt(regr_sxx("marital_index", "education_index")) * sqrt(regr_syy("marital_index", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "education_index") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "education_index") > 0 AND regr_syy("housing_index", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "education_index") / (sqrt(regr_sxx("housing_index", "education_index")) * sqrt(regr_syy("housing_index", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "education_index") > 0 AND regr_syy("loan_index", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "education_index") / (sqrt(regr_sxx("loan_index", "education_index")) * sqrt(regr_syy("loan_index", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "education_index") > 0 AND regr_syy("contact_index", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "education_index") / (sqrt(regr_sxx("contact_index", "education_index")) * sqrt(regr_syy("contact_index", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "education_index") > 0 AND regr_syy("duration", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "education_index") / (sqrt(regr_sxx("duration", "education_index")) * sqrt(regr_syy("duration", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "education_index") > 0 AND regr_syy("campaign", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "education_index") / (sqrt(regr_sxx("campaign", "education_index")) * sqrt(regr_syy("campaign", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "education_index") > 0 AND regr_syy("pdays", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "education_index") / (sqrt(regr_sxx("pdays", "education_index")) * sqrt(regr_syy("pdays", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "education_index") > 0 AND regr_syy("previous", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "education_index") / (sqrt(regr_sxx("previous", "education_index")) * sqrt(regr_syy("previous", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "education_index") > 0 AND regr_syy("emp_var_rate", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "education_index") / (sqrt(regr_sxx("emp_var_rate", "education_index")) * sqrt(regr_syy("emp_var_rate", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "education_index") > 0 AND regr_syy("cons_price_idx", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "education_index") / (sqrt(regr_sxx("cons_price_idx", "education_index")) * sqrt(regr_syy("cons_price_idx", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "education_index") > 0 AND regr_syy("cons_conf_idx", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "education_index") / (sqrt(regr_sxx("cons_conf_idx", "education_index")) * sqrt(regr_syy("cons_conf_idx", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "education_index") > 0 AND regr_syy("euribor3m", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "education_index") / (sqrt(regr_sxx("euribor3m", "education_index")) * sqrt(regr_syy("euribor3m", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'education_index' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "education_index") > 0 AND regr_syy("nr_employed", "education_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "education_index") / (sqrt(regr_sxx("nr_employed", "education_index")) * sqrt(regr_syy("nr_employed", "education_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "housing_index") > 0 AND regr_syy("y", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "housing_index") / (sqrt(regr_sxx("y", "housing_index")) * sqrt(regr_syy("y", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "housing_index") > 0 AND regr_syy("age", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "housing_index") / (sqrt(regr_sxx("age", "housing_index")) * sqrt(regr_syy("age", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "housing_index") > 0 AND regr_syy("marital_index", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "housing_index") / (sqrt(regr_sxx("marital_index", "housing_index")) * sqrt(regr_syy("marital_index", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "housing_index") > 0 AND regr_syy("education_index", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "housing_index") / (sqrt(regr_sxx("education_index", "housing_index")) * sqrt(regr_syy("education_index", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "housing_index") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "housing_index") > 0 AND regr_syy("loan_index", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "housing_index") / (sqrt(regr_sxx("loan_index", "housing_index")) * sqrt(regr_syy("loan_index", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "housing_index") > 0 AND regr_syy("contact_index", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "housing_index") / (sqrt(regr_sxx("contact_index", "housing_index")) * sqrt(regr_syy("contact_index", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "housing_index") > 0 AND regr_syy("duration", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "housing_index") / (sqrt(regr_sxx("duration", "housing_index")) * sqrt(regr_syy("duration", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "housing_index") > 0 AND regr_syy("campaign", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "housing_index") / (sqrt(regr_sxx("campaign", "housing_index")) * sqrt(regr_syy("campaign", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "housing_index") > 0 AND regr_syy("pdays", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "housing_index") / (sqrt(regr_sxx("pdays", "housing_index")) * sqrt(regr_syy("pdays", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "housing_index") > 0 AND regr_syy("previous", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "housing_index") / (sqrt(regr_sxx("previous", "housing_index")) * sqrt(regr_syy("previous", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "housing_index") > 0 AND regr_syy("emp_var_rate", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "housing_index") / (sqrt(regr_sxx("emp_var_rate", "housing_index")) * sqrt(regr_syy("emp_var_rate", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "housing_index") > 0 AND regr_syy("cons_price_idx", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "housing_index") / (sqrt(regr_sxx("cons_price_idx", "housing_index")) * sqrt(regr_syy("cons_price_idx", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "housing_index") > 0 AND regr_syy("cons_conf_idx", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "housing_index") / (sqrt(regr_sxx("cons_conf_idx", "housing_index")) * sqrt(regr_syy("cons_conf_idx", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "housing_index") > 0 AND regr_syy("euribor3m", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "housing_index") / (sqrt(regr_sxx("euribor3m", "housing_index")) * sqrt(regr_syy("euribor3m", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'housing_index' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "housing_index") > 0 AND regr_syy("nr_employed", "housing_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "housing_index") / (sqrt(regr_sxx("nr_employed", "housing_index")) * sqrt(regr_syy("nr_employed", "housing_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "loan_index") > 0 AND regr_syy("y", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "loan_index") / (sqrt(regr_sxx("y", "loan_index")) * sqrt(regr_syy("y", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "loan_index") > 0 AND regr_syy("age", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "loan_index") / (sqrt(regr_sxx("age", "loan_index")) * sqrt(regr_syy("age", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "loan_index") > 0 AND regr_syy("marital_index", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "loan_index") / (sqrt(regr_sxx("marital_index", "loan_index")) * sqrt(regr_syy("marital_index", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "loan_index") > 0 AND regr_syy("education_index", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "loan_index") / (sqrt(regr_sxx("education_index", "loan_index")) * sqrt(regr_syy("education_index", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "loan_index") > 0 AND regr_syy("housing_index", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "loan_index") / (sqrt(regr_sxx("housing_index", "loan_index")) * sqrt(regr_syy("housing_index", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "loan_index") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "loan_index") > 0 AND regr_syy("contact_index", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "loan_index") / (sqrt(regr_sxx("contact_index", "loan_index")) * sqrt(regr_syy("contact_index", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "loan_index") > 0 AND regr_syy("duration", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "loan_index") / (sqrt(regr_sxx("duration", "loan_index")) * sqrt(regr_syy("duration", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "loan_index") > 0 AND regr_syy("campaign", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "loan_index") / (sqrt(regr_sxx("campaign", "loan_index")) * sqrt(regr_syy("campaign", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "loan_index") > 0 AND regr_syy("pdays", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "loan_index") / (sqrt(regr_sxx("pdays", "loan_index")) * sqrt(regr_syy("pdays", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "loan_index") > 0 AND regr_syy("previous", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "loan_index") / (sqrt(regr_sxx("previous", "loan_index")) * sqrt(regr_syy("previous", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "loan_index") > 0 AND regr_syy("emp_var_rate", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "loan_index") / (sqrt(regr_sxx("emp_var_rate", "loan_index")) * sqrt(regr_syy("emp_var_rate", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "loan_index") > 0 AND regr_syy("cons_price_idx", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "loan_index") / (sqrt(regr_sxx("cons_price_idx", "loan_index")) * sqrt(regr_syy("cons_price_idx", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "loan_index") > 0 AND regr_syy("cons_conf_idx", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "loan_index") / (sqrt(regr_sxx("cons_conf_idx", "loan_index")) * sqrt(regr_syy("cons_conf_idx", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "loan_index") > 0 AND regr_syy("euribor3m", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "loan_index") / (sqrt(regr_sxx("euribor3m", "loan_index")) * sqrt(regr_syy("euribor3m", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'loan_index' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "loan_index") > 0 AND regr_syy("nr_employed", "loan_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "loan_index") / (sqrt(regr_sxx("nr_employed", "loan_index")) * sqrt(regr_syy("nr_employed", "loan_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "contact_index") > 0 AND regr_syy("y", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "contact_index") / (sqrt(regr_sxx("y", "contact_index")) * sqrt(regr_syy("y", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "contact_index") > 0 AND regr_syy("age", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "contact_index") / (sqrt(regr_sxx("age", "contact_index")) * sqrt(regr_syy("age", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "contact_index") > 0 AND regr_syy("marital_index", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "contact_index") / (sqrt(regr_sxx("marital_index", "contact_index")) * sqrt(regr_syy("marital_index", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "contact_index") > 0 AND regr_syy("education_index", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "contact_index") / (sqrt(regr_sxx("education_index", "contact_index")) * sqrt(regr_syy("education_index", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "contact_index") > 0 AND regr_syy("housing_index", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "contact_index") / (sqrt(regr_sxx("housing_index", "contact_index")) * sqrt(regr_syy("housing_index", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "contact_index") > 0 AND regr_syy("loan_index", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "contact_index") / (sqrt(regr_sxx("loan_index", "contact_index")) * sqrt(regr_syy("loan_index", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "contact_index") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "contact_index") > 0 AND regr_syy("duration", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "contact_index") / (sqrt(regr_sxx("duration", "contact_index")) * sqrt(regr_syy("duration", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "contact_index") > 0 AND regr_syy("campaign", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "contact_index") / (sqrt(regr_sxx("campaign", "contact_index")) * sqrt(regr_syy("campaign", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "contact_index") > 0 AND regr_syy("pdays", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "contact_index") / (sqrt(regr_sxx("pdays", "contact_index")) * sqrt(regr_syy("pdays", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "contact_index") > 0 AND regr_syy("previous", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "contact_index") / (sqrt(regr_sxx("previous", "contact_index")) * sqrt(regr_syy("previous", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "contact_index") > 0 AND regr_syy("emp_var_rate", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "contact_index") / (sqrt(regr_sxx("emp_var_rate", "contact_index")) * sqrt(regr_syy("emp_var_rate", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "contact_index") > 0 AND regr_syy("cons_price_idx", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "contact_index") / (sqrt(regr_sxx("cons_price_idx", "contact_index")) * sqrt(regr_syy("cons_price_idx", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "contact_index") > 0 AND regr_syy("cons_conf_idx", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "contact_index") / (sqrt(regr_sxx("cons_conf_idx", "contact_index")) * sqrt(regr_syy("cons_conf_idx", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "contact_index") > 0 AND regr_syy("euribor3m", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "contact_index") / (sqrt(regr_sxx("euribor3m", "contact_index")) * sqrt(regr_syy("euribor3m", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'contact_index' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "contact_index") > 0 AND regr_syy("nr_employed", "contact_index") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "contact_index") / (sqrt(regr_sxx("nr_employed", "contact_index")) * sqrt(regr_syy("nr_employed", "contact_index"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "duration") > 0 AND regr_syy("y", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "duration") / (sqrt(regr_sxx("y", "duration")) * sqrt(regr_syy("y", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "duration") > 0 AND regr_syy("age", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "duration") / (sqrt(regr_sxx("age", "duration")) * sqrt(regr_syy("age", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "duration") > 0 AND regr_syy("marital_index", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "duration") / (sqrt(regr_sxx("marital_index", "duration")) * sqrt(regr_syy("marital_index", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "duration") > 0 AND regr_syy("education_index", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "duration") / (sqrt(regr_sxx("education_index", "duration")) * sqrt(regr_syy("education_index", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "duration") > 0 AND regr_syy("housing_index", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "duration") / (sqrt(regr_sxx("housing_index", "duration")) * sqrt(regr_syy("housing_index", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "duration") > 0 AND regr_syy("loan_index", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "duration") / (sqrt(regr_sxx("loan_index", "duration")) * sqrt(regr_syy("loan_index", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "duration") > 0 AND regr_syy("contact_index", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "duration") / (sqrt(regr_sxx("contact_index", "duration")) * sqrt(regr_syy("contact_index", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "duration") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "duration") > 0 AND regr_syy("campaign", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "duration") / (sqrt(regr_sxx("campaign", "duration")) * sqrt(regr_syy("campaign", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "duration") > 0 AND regr_syy("pdays", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "duration") / (sqrt(regr_sxx("pdays", "duration")) * sqrt(regr_syy("pdays", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "duration") > 0 AND regr_syy("previous", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "duration") / (sqrt(regr_sxx("previous", "duration")) * sqrt(regr_syy("previous", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "duration") > 0 AND regr_syy("emp_var_rate", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "duration") / (sqrt(regr_sxx("emp_var_rate", "duration")) * sqrt(regr_syy("emp_var_rate", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "duration") > 0 AND regr_syy("cons_price_idx", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "duration") / (sqrt(regr_sxx("cons_price_idx", "duration")) * sqrt(regr_syy("cons_price_idx", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "duration") > 0 AND regr_syy("cons_conf_idx", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "duration") / (sqrt(regr_sxx("cons_conf_idx", "duration")) * sqrt(regr_syy("cons_conf_idx", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "duration") > 0 AND regr_syy("euribor3m", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "duration") / (sqrt(regr_sxx("euribor3m", "duration")) * sqrt(regr_syy("euribor3m", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'duration' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "duration") > 0 AND regr_syy("nr_employed", "duration") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "duration") / (sqrt(regr_sxx("nr_employed", "duration")) * sqrt(regr_syy("nr_employed", "duration"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "campaign") > 0 AND regr_syy("y", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "campaign") / (sqrt(regr_sxx("y", "campaign")) * sqrt(regr_syy("y", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "campaign") > 0 AND regr_syy("age", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "campaign") / (sqrt(regr_sxx("age", "campaign")) * sqrt(regr_syy("age", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "campaign") > 0 AND regr_syy("marital_index", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "campaign") / (sqrt(regr_sxx("marital_index", "campaign")) * sqrt(regr_syy("marital_index", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "campaign") > 0 AND regr_syy("education_index", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "campaign") / (sqrt(regr_sxx("education_index", "campaign")) * sqrt(regr_syy("education_index", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "campaign") > 0 AND regr_syy("housing_index", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "campaign") / (sqrt(regr_sxx("housing_index", "campaign")) * sqrt(regr_syy("housing_index", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "campaign") > 0 AND regr_syy("loan_index", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "campaign") / (sqrt(regr_sxx("loan_index", "campaign")) * sqrt(regr_syy("loan_index", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "campaign") > 0 AND regr_syy("contact_index", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "campaign") / (sqrt(regr_sxx("contact_index", "campaign")) * sqrt(regr_syy("contact_index", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "campaign") > 0 AND regr_syy("duration", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "campaign") / (sqrt(regr_sxx("duration", "campaign")) * sqrt(regr_syy("duration", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "campaign") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "campaign") > 0 AND regr_syy("pdays", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "campaign") / (sqrt(regr_sxx("pdays", "campaign")) * sqrt(regr_syy("pdays", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "campaign") > 0 AND regr_syy("previous", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "campaign") / (sqrt(regr_sxx("previous", "campaign")) * sqrt(regr_syy("previous", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "campaign") > 0 AND regr_syy("emp_var_rate", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "campaign") / (sqrt(regr_sxx("emp_var_rate", "campaign")) * sqrt(regr_syy("emp_var_rate", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "campaign") > 0 AND regr_syy("cons_price_idx", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "campaign") / (sqrt(regr_sxx("cons_price_idx", "campaign")) * sqrt(regr_syy("cons_price_idx", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "campaign") > 0 AND regr_syy("cons_conf_idx", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "campaign") / (sqrt(regr_sxx("cons_conf_idx", "campaign")) * sqrt(regr_syy("cons_conf_idx", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "campaign") > 0 AND regr_syy("euribor3m", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "campaign") / (sqrt(regr_sxx("euribor3m", "campaign")) * sqrt(regr_syy("euribor3m", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'campaign' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "campaign") > 0 AND regr_syy("nr_employed", "campaign") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "campaign") / (sqrt(regr_sxx("nr_employed", "campaign")) * sqrt(regr_syy("nr_employed", "campaign"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "pdays") > 0 AND regr_syy("y", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "pdays") / (sqrt(regr_sxx("y", "pdays")) * sqrt(regr_syy("y", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "pdays") > 0 AND regr_syy("age", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "pdays") / (sqrt(regr_sxx("age", "pdays")) * sqrt(regr_syy("age", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "pdays") > 0 AND regr_syy("marital_index", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "pdays") / (sqrt(regr_sxx("marital_index", "pdays")) * sqrt(regr_syy("marital_index", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "pdays") > 0 AND regr_syy("education_index", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "pdays") / (sqrt(regr_sxx("education_index", "pdays")) * sqrt(regr_syy("education_index", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "pdays") > 0 AND regr_syy("housing_index", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "pdays") / (sqrt(regr_sxx("housing_index", "pdays")) * sqrt(regr_syy("housing_index", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "pdays") > 0 AND regr_syy("loan_index", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "pdays") / (sqrt(regr_sxx("loan_index", "pdays")) * sqrt(regr_syy("loan_index", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "pdays") > 0 AND regr_syy("contact_index", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "pdays") / (sqrt(regr_sxx("contact_index", "pdays")) * sqrt(regr_syy("contact_index", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "pdays") > 0 AND regr_syy("duration", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "pdays") / (sqrt(regr_sxx("duration", "pdays")) * sqrt(regr_syy("duration", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "pdays") > 0 AND regr_syy("campaign", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "pdays") / (sqrt(regr_sxx("campaign", "pdays")) * sqrt(regr_syy("campaign", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "pdays") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "pdays") > 0 AND regr_syy("previous", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "pdays") / (sqrt(regr_sxx("previous", "pdays")) * sqrt(regr_syy("previous", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "pdays") > 0 AND regr_syy("emp_var_rate", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "pdays") / (sqrt(regr_sxx("emp_var_rate", "pdays")) * sqrt(regr_syy("emp_var_rate", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "pdays") > 0 AND regr_syy("cons_price_idx", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "pdays") / (sqrt(regr_sxx("cons_price_idx", "pdays")) * sqrt(regr_syy("cons_price_idx", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "pdays") > 0 AND regr_syy("cons_conf_idx", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "pdays") / (sqrt(regr_sxx("cons_conf_idx", "pdays")) * sqrt(regr_syy("cons_conf_idx", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "pdays") > 0 AND regr_syy("euribor3m", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "pdays") / (sqrt(regr_sxx("euribor3m", "pdays")) * sqrt(regr_syy("euribor3m", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'pdays' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "pdays") > 0 AND regr_syy("nr_employed", "pdays") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "pdays") / (sqrt(regr_sxx("nr_employed", "pdays")) * sqrt(regr_syy("nr_employed", "pdays"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "previous") > 0 AND regr_syy("y", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "previous") / (sqrt(regr_sxx("y", "previous")) * sqrt(regr_syy("y", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "previous") > 0 AND regr_syy("age", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "previous") / (sqrt(regr_sxx("age", "previous")) * sqrt(regr_syy("age", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "previous") > 0 AND regr_syy("marital_index", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "previous") / (sqrt(regr_sxx("marital_index", "previous")) * sqrt(regr_syy("marital_index", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "previous") > 0 AND regr_syy("education_index", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "previous") / (sqrt(regr_sxx("education_index", "previous")) * sqrt(regr_syy("education_index", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "previous") > 0 AND regr_syy("housing_index", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "previous") / (sqrt(regr_sxx("housing_index", "previous")) * sqrt(regr_syy("housing_index", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "previous") > 0 AND regr_syy("loan_index", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "previous") / (sqrt(regr_sxx("loan_index", "previous")) * sqrt(regr_syy("loan_index", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "previous") > 0 AND regr_syy("contact_index", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "previous") / (sqrt(regr_sxx("contact_index", "previous")) * sqrt(regr_syy("contact_index", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "previous") > 0 AND regr_syy("duration", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "previous") / (sqrt(regr_sxx("duration", "previous")) * sqrt(regr_syy("duration", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "previous") > 0 AND regr_syy("campaign", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "previous") / (sqrt(regr_sxx("campaign", "previous")) * sqrt(regr_syy("campaign", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "previous") > 0 AND regr_syy("pdays", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "previous") / (sqrt(regr_sxx("pdays", "previous")) * sqrt(regr_syy("pdays", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "previous") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "previous") > 0 AND regr_syy("emp_var_rate", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "previous") / (sqrt(regr_sxx("emp_var_rate", "previous")) * sqrt(regr_syy("emp_var_rate", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "previous") > 0 AND regr_syy("cons_price_idx", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "previous") / (sqrt(regr_sxx("cons_price_idx", "previous")) * sqrt(regr_syy("cons_price_idx", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "previous") > 0 AND regr_syy("cons_conf_idx", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "previous") / (sqrt(regr_sxx("cons_conf_idx", "previous")) * sqrt(regr_syy("cons_conf_idx", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "previous") > 0 AND regr_syy("euribor3m", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "previous") / (sqrt(regr_sxx("euribor3m", "previous")) * sqrt(regr_syy("euribor3m", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'previous' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "previous") > 0 AND regr_syy("nr_employed", "previous") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "previous") / (sqrt(regr_sxx("nr_employed", "previous")) * sqrt(regr_syy("nr_employed", "previous"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "emp_var_rate") > 0 AND regr_syy("y", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "emp_var_rate") / (sqrt(regr_sxx("y", "emp_var_rate")) * sqrt(regr_syy("y", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "emp_var_rate") > 0 AND regr_syy("age", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "emp_var_rate") / (sqrt(regr_sxx("age", "emp_var_rate")) * sqrt(regr_syy("age", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "emp_var_rate") > 0 AND regr_syy("marital_index", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "emp_var_rate") / (sqrt(regr_sxx("marital_index", "emp_var_rate")) * sqrt(regr_syy("marital_index", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "emp_var_rate") > 0 AND regr_syy("education_index", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "emp_var_rate") / (sqrt(regr_sxx("education_index", "emp_var_rate")) * sqrt(regr_syy("education_index", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "emp_var_rate") > 0 AND regr_syy("housing_index", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "emp_var_rate") / (sqrt(regr_sxx("housing_index", "emp_var_rate")) * sqrt(regr_syy("housing_index", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "emp_var_rate") > 0 AND regr_syy("loan_index", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "emp_var_rate") / (sqrt(regr_sxx("loan_index", "emp_var_rate")) * sqrt(regr_syy("loan_index", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "emp_var_rate") > 0 AND regr_syy("contact_index", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "emp_var_rate") / (sqrt(regr_sxx("contact_index", "emp_var_rate")) * sqrt(regr_syy("contact_index", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "emp_var_rate") > 0 AND regr_syy("duration", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "emp_var_rate") / (sqrt(regr_sxx("duration", "emp_var_rate")) * sqrt(regr_syy("duration", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "emp_var_rate") > 0 AND regr_syy("campaign", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "emp_var_rate") / (sqrt(regr_sxx("campaign", "emp_var_rate")) * sqrt(regr_syy("campaign", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "emp_var_rate") > 0 AND regr_syy("pdays", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "emp_var_rate") / (sqrt(regr_sxx("pdays", "emp_var_rate")) * sqrt(regr_syy("pdays", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "emp_var_rate") > 0 AND regr_syy("previous", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "emp_var_rate") / (sqrt(regr_sxx("previous", "emp_var_rate")) * sqrt(regr_syy("previous", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "emp_var_rate") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "emp_var_rate") > 0 AND regr_syy("cons_price_idx", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "emp_var_rate") / (sqrt(regr_sxx("cons_price_idx", "emp_var_rate")) * sqrt(regr_syy("cons_price_idx", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "emp_var_rate") > 0 AND regr_syy("cons_conf_idx", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "emp_var_rate") / (sqrt(regr_sxx("cons_conf_idx", "emp_var_rate")) * sqrt(regr_syy("cons_conf_idx", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "emp_var_rate") > 0 AND regr_syy("euribor3m", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "emp_var_rate") / (sqrt(regr_sxx("euribor3m", "emp_var_rate")) * sqrt(regr_syy("euribor3m", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'emp_var_rate' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "emp_var_rate") > 0 AND regr_syy("nr_employed", "emp_var_rate") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "emp_var_rate") / (sqrt(regr_sxx("nr_employed", "emp_var_rate")) * sqrt(regr_syy("nr_employed", "emp_var_rate"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "cons_price_idx") > 0 AND regr_syy("y", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "cons_price_idx") / (sqrt(regr_sxx("y", "cons_price_idx")) * sqrt(regr_syy("y", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "cons_price_idx") > 0 AND regr_syy("age", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "cons_price_idx") / (sqrt(regr_sxx("age", "cons_price_idx")) * sqrt(regr_syy("age", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "cons_price_idx") > 0 AND regr_syy("marital_index", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "cons_price_idx") / (sqrt(regr_sxx("marital_index", "cons_price_idx")) * sqrt(regr_syy("marital_index", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "cons_price_idx") > 0 AND regr_syy("education_index", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "cons_price_idx") / (sqrt(regr_sxx("education_index", "cons_price_idx")) * sqrt(regr_syy("education_index", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "cons_price_idx") > 0 AND regr_syy("housing_index", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "cons_price_idx") / (sqrt(regr_sxx("housing_index", "cons_price_idx")) * sqrt(regr_syy("housing_index", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "cons_price_idx") > 0 AND regr_syy("loan_index", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "cons_price_idx") / (sqrt(regr_sxx("loan_index", "cons_price_idx")) * sqrt(regr_syy("loan_index", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "cons_price_idx") > 0 AND regr_syy("contact_index", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "cons_price_idx") / (sqrt(regr_sxx("contact_index", "cons_price_idx")) * sqrt(regr_syy("contact_index", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "cons_price_idx") > 0 AND regr_syy("duration", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "cons_price_idx") / (sqrt(regr_sxx("duration", "cons_price_idx")) * sqrt(regr_syy("duration", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "cons_price_idx") > 0 AND regr_syy("campaign", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "cons_price_idx") / (sqrt(regr_sxx("campaign", "cons_price_idx")) * sqrt(regr_syy("campaign", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "cons_price_idx") > 0 AND regr_syy("pdays", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "cons_price_idx") / (sqrt(regr_sxx("pdays", "cons_price_idx")) * sqrt(regr_syy("pdays", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "cons_price_idx") > 0 AND regr_syy("previous", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "cons_price_idx") / (sqrt(regr_sxx("previous", "cons_price_idx")) * sqrt(regr_syy("previous", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "cons_price_idx") > 0 AND regr_syy("emp_var_rate", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "cons_price_idx") / (sqrt(regr_sxx("emp_var_rate", "cons_price_idx")) * sqrt(regr_syy("emp_var_rate", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "cons_price_idx") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "cons_price_idx") > 0 AND regr_syy("cons_conf_idx", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "cons_price_idx") / (sqrt(regr_sxx("cons_conf_idx", "cons_price_idx")) * sqrt(regr_syy("cons_conf_idx", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "cons_price_idx") > 0 AND regr_syy("euribor3m", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "cons_price_idx") / (sqrt(regr_sxx("euribor3m", "cons_price_idx")) * sqrt(regr_syy("euribor3m", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_price_idx' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "cons_price_idx") > 0 AND regr_syy("nr_employed", "cons_price_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "cons_price_idx") / (sqrt(regr_sxx("nr_employed", "cons_price_idx")) * sqrt(regr_syy("nr_employed", "cons_price_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "cons_conf_idx") > 0 AND regr_syy("y", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "cons_conf_idx") / (sqrt(regr_sxx("y", "cons_conf_idx")) * sqrt(regr_syy("y", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "cons_conf_idx") > 0 AND regr_syy("age", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "cons_conf_idx") / (sqrt(regr_sxx("age", "cons_conf_idx")) * sqrt(regr_syy("age", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "cons_conf_idx") > 0 AND regr_syy("marital_index", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "cons_conf_idx") / (sqrt(regr_sxx("marital_index", "cons_conf_idx")) * sqrt(regr_syy("marital_index", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "cons_conf_idx") > 0 AND regr_syy("education_index", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "cons_conf_idx") / (sqrt(regr_sxx("education_index", "cons_conf_idx")) * sqrt(regr_syy("education_index", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "cons_conf_idx") > 0 AND regr_syy("housing_index", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "cons_conf_idx") / (sqrt(regr_sxx("housing_index", "cons_conf_idx")) * sqrt(regr_syy("housing_index", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "cons_conf_idx") > 0 AND regr_syy("loan_index", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "cons_conf_idx") / (sqrt(regr_sxx("loan_index", "cons_conf_idx")) * sqrt(regr_syy("loan_index", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "cons_conf_idx") > 0 AND regr_syy("contact_index", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "cons_conf_idx") / (sqrt(regr_sxx("contact_index", "cons_conf_idx")) * sqrt(regr_syy("contact_index", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "cons_conf_idx") > 0 AND regr_syy("duration", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "cons_conf_idx") / (sqrt(regr_sxx("duration", "cons_conf_idx")) * sqrt(regr_syy("duration", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "cons_conf_idx") > 0 AND regr_syy("campaign", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "cons_conf_idx") / (sqrt(regr_sxx("campaign", "cons_conf_idx")) * sqrt(regr_syy("campaign", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "cons_conf_idx") > 0 AND regr_syy("pdays", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "cons_conf_idx") / (sqrt(regr_sxx("pdays", "cons_conf_idx")) * sqrt(regr_syy("pdays", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "cons_conf_idx") > 0 AND regr_syy("previous", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "cons_conf_idx") / (sqrt(regr_sxx("previous", "cons_conf_idx")) * sqrt(regr_syy("previous", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "cons_conf_idx") > 0 AND regr_syy("emp_var_rate", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "cons_conf_idx") / (sqrt(regr_sxx("emp_var_rate", "cons_conf_idx")) * sqrt(regr_syy("emp_var_rate", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "cons_conf_idx") > 0 AND regr_syy("cons_price_idx", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "cons_conf_idx") / (sqrt(regr_sxx("cons_price_idx", "cons_conf_idx")) * sqrt(regr_syy("cons_price_idx", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "cons_conf_idx") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "cons_conf_idx") > 0 AND regr_syy("euribor3m", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "cons_conf_idx") / (sqrt(regr_sxx("euribor3m", "cons_conf_idx")) * sqrt(regr_syy("euribor3m", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'cons_conf_idx' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "cons_conf_idx") > 0 AND regr_syy("nr_employed", "cons_conf_idx") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "cons_conf_idx") / (sqrt(regr_sxx("nr_employed", "cons_conf_idx")) * sqrt(regr_syy("nr_employed", "cons_conf_idx"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "euribor3m") > 0 AND regr_syy("y", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "euribor3m") / (sqrt(regr_sxx("y", "euribor3m")) * sqrt(regr_syy("y", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "euribor3m") > 0 AND regr_syy("age", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "euribor3m") / (sqrt(regr_sxx("age", "euribor3m")) * sqrt(regr_syy("age", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "euribor3m") > 0 AND regr_syy("marital_index", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "euribor3m") / (sqrt(regr_sxx("marital_index", "euribor3m")) * sqrt(regr_syy("marital_index", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "euribor3m") > 0 AND regr_syy("education_index", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "euribor3m") / (sqrt(regr_sxx("education_index", "euribor3m")) * sqrt(regr_syy("education_index", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "euribor3m") > 0 AND regr_syy("housing_index", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "euribor3m") / (sqrt(regr_sxx("housing_index", "euribor3m")) * sqrt(regr_syy("housing_index", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "euribor3m") > 0 AND regr_syy("loan_index", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "euribor3m") / (sqrt(regr_sxx("loan_index", "euribor3m")) * sqrt(regr_syy("loan_index", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "euribor3m") > 0 AND regr_syy("contact_index", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "euribor3m") / (sqrt(regr_sxx("contact_index", "euribor3m")) * sqrt(regr_syy("contact_index", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "euribor3m") > 0 AND regr_syy("duration", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "euribor3m") / (sqrt(regr_sxx("duration", "euribor3m")) * sqrt(regr_syy("duration", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "euribor3m") > 0 AND regr_syy("campaign", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "euribor3m") / (sqrt(regr_sxx("campaign", "euribor3m")) * sqrt(regr_syy("campaign", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "euribor3m") > 0 AND regr_syy("pdays", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "euribor3m") / (sqrt(regr_sxx("pdays", "euribor3m")) * sqrt(regr_syy("pdays", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "euribor3m") > 0 AND regr_syy("previous", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "euribor3m") / (sqrt(regr_sxx("previous", "euribor3m")) * sqrt(regr_syy("previous", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "euribor3m") > 0 AND regr_syy("emp_var_rate", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "euribor3m") / (sqrt(regr_sxx("emp_var_rate", "euribor3m")) * sqrt(regr_syy("emp_var_rate", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "euribor3m") > 0 AND regr_syy("cons_price_idx", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "euribor3m") / (sqrt(regr_sxx("cons_price_idx", "euribor3m")) * sqrt(regr_syy("cons_price_idx", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "euribor3m") > 0 AND regr_syy("cons_conf_idx", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "euribor3m") / (sqrt(regr_sxx("cons_conf_idx", "euribor3m")) * sqrt(regr_syy("cons_conf_idx", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "euribor3m") > 0 THEN 1.0 END AS corr FROM coded
UNION ALL
SELECT 'euribor3m' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "euribor3m") > 0 AND regr_syy("nr_employed", "euribor3m") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("nr_employed", "euribor3m") / (sqrt(regr_sxx("nr_employed", "euribor3m")) * sqrt(regr_syy("nr_employed", "euribor3m"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'y' AS column_b, CASE WHEN regr_sxx("y", "nr_employed") > 0 AND regr_syy("y", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("y", "nr_employed") / (sqrt(regr_sxx("y", "nr_employed")) * sqrt(regr_syy("y", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'age' AS column_b, CASE WHEN regr_sxx("age", "nr_employed") > 0 AND regr_syy("age", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("age", "nr_employed") / (sqrt(regr_sxx("age", "nr_employed")) * sqrt(regr_syy("age", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'marital_index' AS column_b, CASE WHEN regr_sxx("marital_index", "nr_employed") > 0 AND regr_syy("marital_index", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("marital_index", "nr_employed") / (sqrt(regr_sxx("marital_index", "nr_employed")) * sqrt(regr_syy("marital_index", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'education_index' AS column_b, CASE WHEN regr_sxx("education_index", "nr_employed") > 0 AND regr_syy("education_index", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("education_index", "nr_employed") / (sqrt(regr_sxx("education_index", "nr_employed")) * sqrt(regr_syy("education_index", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'housing_index' AS column_b, CASE WHEN regr_sxx("housing_index", "nr_employed") > 0 AND regr_syy("housing_index", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("housing_index", "nr_employed") / (sqrt(regr_sxx("housing_index", "nr_employed")) * sqrt(regr_syy("housing_index", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'loan_index' AS column_b, CASE WHEN regr_sxx("loan_index", "nr_employed") > 0 AND regr_syy("loan_index", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("loan_index", "nr_employed") / (sqrt(regr_sxx("loan_index", "nr_employed")) * sqrt(regr_syy("loan_index", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'contact_index' AS column_b, CASE WHEN regr_sxx("contact_index", "nr_employed") > 0 AND regr_syy("contact_index", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("contact_index", "nr_employed") / (sqrt(regr_sxx("contact_index", "nr_employed")) * sqrt(regr_syy("contact_index", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'duration' AS column_b, CASE WHEN regr_sxx("duration", "nr_employed") > 0 AND regr_syy("duration", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("duration", "nr_employed") / (sqrt(regr_sxx("duration", "nr_employed")) * sqrt(regr_syy("duration", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'campaign' AS column_b, CASE WHEN regr_sxx("campaign", "nr_employed") > 0 AND regr_syy("campaign", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("campaign", "nr_employed") / (sqrt(regr_sxx("campaign", "nr_employed")) * sqrt(regr_syy("campaign", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'pdays' AS column_b, CASE WHEN regr_sxx("pdays", "nr_employed") > 0 AND regr_syy("pdays", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("pdays", "nr_employed") / (sqrt(regr_sxx("pdays", "nr_employed")) * sqrt(regr_syy("pdays", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'previous' AS column_b, CASE WHEN regr_sxx("previous", "nr_employed") > 0 AND regr_syy("previous", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("previous", "nr_employed") / (sqrt(regr_sxx("previous", "nr_employed")) * sqrt(regr_syy("previous", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'emp_var_rate' AS column_b, CASE WHEN regr_sxx("emp_var_rate", "nr_employed") > 0 AND regr_syy("emp_var_rate", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("emp_var_rate", "nr_employed") / (sqrt(regr_sxx("emp_var_rate", "nr_employed")) * sqrt(regr_syy("emp_var_rate", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'cons_price_idx' AS column_b, CASE WHEN regr_sxx("cons_price_idx", "nr_employed") > 0 AND regr_syy("cons_price_idx", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_price_idx", "nr_employed") / (sqrt(regr_sxx("cons_price_idx", "nr_employed")) * sqrt(regr_syy("cons_price_idx", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'cons_conf_idx' AS column_b, CASE WHEN regr_sxx("cons_conf_idx", "nr_employed") > 0 AND regr_syy("cons_conf_idx", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("cons_conf_idx", "nr_employed") / (sqrt(regr_sxx("cons_conf_idx", "nr_employed")) * sqrt(regr_syy("cons_conf_idx", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'euribor3m' AS column_b, CASE WHEN regr_sxx("euribor3m", "nr_employed") > 0 AND regr_syy("euribor3m", "nr_employed") > 0 THEN greatest(-1.0, least(1.0, regr_sxy("euribor3m", "nr_employed") / (sqrt(regr_sxx("euribor3m", "nr_employed")) * sqrt(regr_syy("euribor3m", "nr_employed"))))) END AS corr FROM coded
UNION ALL
SELECT 'nr_employed' AS column_a, 'nr_employed' AS column_b, CASE WHEN regr_sxx("nr_employed", "nr_employed") > 0 THEN 1.0 END AS corr FROM coded
