WITH
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts) WHERE rn = 1)
SELECT "contact_id", "client_id", "campaign_id", "contacted_at", "loaded_at", "age", "job", "marital", "education", "default", "housing", "loan", "contact", "month", "day_of_week", "duration", "campaign", "pdays", "previous", "poutcome", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "y", "agent_note" FROM cur
