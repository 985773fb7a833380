SELECT 'contact_id' AS "column", count(*) - count("contact_id") AS nulls FROM contacts
UNION ALL
SELECT 'client_id' AS "column", count(*) - count("client_id") AS nulls FROM contacts
UNION ALL
SELECT 'campaign_id' AS "column", count(*) - count("campaign_id") AS nulls FROM contacts
UNION ALL
SELECT 'contacted_at' AS "column", count(*) - count("contacted_at") AS nulls FROM contacts
UNION ALL
SELECT 'loaded_at' AS "column", count(*) - count("loaded_at") AS nulls FROM contacts
UNION ALL
SELECT 'age' AS "column", count(*) - count("age") AS nulls FROM contacts
UNION ALL
SELECT 'job' AS "column", count(*) - count("job") AS nulls FROM contacts
UNION ALL
SELECT 'marital' AS "column", count(*) - count("marital") AS nulls FROM contacts
UNION ALL
SELECT 'education' AS "column", count(*) - count("education") AS nulls FROM contacts
UNION ALL
SELECT 'default' AS "column", count(*) - count("default") AS nulls FROM contacts
UNION ALL
SELECT 'housing' AS "column", count(*) - count("housing") AS nulls FROM contacts
UNION ALL
SELECT 'loan' AS "column", count(*) - count("loan") AS nulls FROM contacts
UNION ALL
SELECT 'contact' AS "column", count(*) - count("contact") AS nulls FROM contacts
UNION ALL
SELECT 'month' AS "column", count(*) - count("month") AS nulls FROM contacts
UNION ALL
SELECT 'day_of_week' AS "column", count(*) - count("day_of_week") AS nulls FROM contacts
UNION ALL
SELECT 'duration' AS "column", count(*) - count("duration") AS nulls FROM contacts
UNION ALL
SELECT 'campaign' AS "column", count(*) - count("campaign") AS nulls FROM contacts
UNION ALL
SELECT 'pdays' AS "column", count(*) - count("pdays") AS nulls FROM contacts
UNION ALL
SELECT 'previous' AS "column", count(*) - count("previous") AS nulls FROM contacts
UNION ALL
SELECT 'poutcome' AS "column", count(*) - count("poutcome") AS nulls FROM contacts
UNION ALL
SELECT 'emp_var_rate' AS "column", count(*) - count("emp_var_rate") AS nulls FROM contacts
UNION ALL
SELECT 'cons_price_idx' AS "column", count(*) - count("cons_price_idx") AS nulls FROM contacts
UNION ALL
SELECT 'cons_conf_idx' AS "column", count(*) - count("cons_conf_idx") AS nulls FROM contacts
UNION ALL
SELECT 'euribor3m' AS "column", count(*) - count("euribor3m") AS nulls FROM contacts
UNION ALL
SELECT 'nr_employed' AS "column", count(*) - count("nr_employed") AS nulls FROM contacts
UNION ALL
SELECT 'y' AS "column", count(*) - count("y") AS nulls FROM contacts
UNION ALL
SELECT 'agent_note' AS "column", count(*) - count("agent_note") AS nulls FROM contacts
