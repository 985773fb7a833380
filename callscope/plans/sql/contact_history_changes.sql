WITH
d AS (SELECT DISTINCT * FROM contacts),
l AS (SELECT contact_id, loaded_at, lag(loaded_at) OVER w AS previous_loaded_at, [
  {'field': 'client_id', 'old_value': CAST(lag("client_id") OVER w AS VARCHAR), 'new_value': CAST("client_id" AS VARCHAR)},
  {'field': 'campaign_id', 'old_value': CAST(lag("campaign_id") OVER w AS VARCHAR), 'new_value': CAST("campaign_id" AS VARCHAR)},
  {'field': 'contacted_at', 'old_value': strftime(lag("contacted_at") OVER w, '%Y-%m-%d %H:%M:%S.%f'), 'new_value': strftime("contacted_at", '%Y-%m-%d %H:%M:%S.%f')},
  {'field': 'age', 'old_value': CAST(lag("age") OVER w AS VARCHAR), 'new_value': CAST("age" AS VARCHAR)},
  {'field': 'job', 'old_value': CAST(lag("job") OVER w AS VARCHAR), 'new_value': CAST("job" AS VARCHAR)},
  {'field': 'marital', 'old_value': CAST(lag("marital") OVER w AS VARCHAR), 'new_value': CAST("marital" AS VARCHAR)},
  {'field': 'education', 'old_value': CAST(lag("education") OVER w AS VARCHAR), 'new_value': CAST("education" AS VARCHAR)},
  {'field': 'default', 'old_value': CAST(lag("default") OVER w AS VARCHAR), 'new_value': CAST("default" AS VARCHAR)},
  {'field': 'housing', 'old_value': CAST(lag("housing") OVER w AS VARCHAR), 'new_value': CAST("housing" AS VARCHAR)},
  {'field': 'loan', 'old_value': CAST(lag("loan") OVER w AS VARCHAR), 'new_value': CAST("loan" AS VARCHAR)},
  {'field': 'contact', 'old_value': CAST(lag("contact") OVER w AS VARCHAR), 'new_value': CAST("contact" AS VARCHAR)},
  {'field': 'month', 'old_value': CAST(lag("month") OVER w AS VARCHAR), 'new_value': CAST("month" AS VARCHAR)},
  {'field': 'day_of_week', 'old_value': CAST(lag("day_of_week") OVER w AS VARCHAR), 'new_value': CAST("day_of_week" AS VARCHAR)},
  {'field': 'duration', 'old_value': CAST(lag("duration") OVER w AS VARCHAR), 'new_value': CAST("duration" AS VARCHAR)},
  {'field': 'campaign', 'old_value': CAST(lag("campaign") OVER w AS VARCHAR), 'new_value': CAST("campaign" AS VARCHAR)},
  {'field': 'pdays', 'old_value': CAST(lag("pdays") OVER w AS VARCHAR), 'new_value': CAST("pdays" AS VARCHAR)},
  {'field': 'previous', 'old_value': CAST(lag("previous") OVER w AS VARCHAR), 'new_value': CAST("previous" AS VARCHAR)},
  {'field': 'poutcome', 'old_value': CAST(lag("poutcome") OVER w AS VARCHAR), 'new_value': CAST("poutcome" AS VARCHAR)},
  {'field': 'emp_var_rate', 'old_value': CAST(lag("emp_var_rate") OVER w AS VARCHAR), 'new_value': CAST("emp_var_rate" AS VARCHAR)},
  {'field': 'cons_price_idx', 'old_value': CAST(lag("cons_price_idx") OVER w AS VARCHAR), 'new_value': CAST("cons_price_idx" AS VARCHAR)},
  {'field': 'cons_conf_idx', 'old_value': CAST(lag("cons_conf_idx") OVER w AS VARCHAR), 'new_value': CAST("cons_conf_idx" AS VARCHAR)},
  {'field': 'euribor3m', 'old_value': CAST(lag("euribor3m") OVER w AS VARCHAR), 'new_value': CAST("euribor3m" AS VARCHAR)},
  {'field': 'nr_employed', 'old_value': CAST(lag("nr_employed") OVER w AS VARCHAR), 'new_value': CAST("nr_employed" AS VARCHAR)},
  {'field': 'y', 'old_value': CAST(lag("y") OVER w AS VARCHAR), 'new_value': CAST("y" AS VARCHAR)},
  {'field': 'agent_note', 'old_value': CAST(lag("agent_note") OVER w AS VARCHAR), 'new_value': CAST("agent_note" AS VARCHAR)}
] AS diffs
FROM d WINDOW w AS (PARTITION BY contact_id ORDER BY loaded_at)),
u AS (SELECT contact_id, loaded_at, previous_loaded_at, unnest(diffs) AS c FROM l WHERE previous_loaded_at IS NOT NULL)
SELECT contact_id, loaded_at, previous_loaded_at, c.field AS field, c.old_value AS old_value, c.new_value AS new_value
FROM u WHERE c.old_value IS DISTINCT FROM c.new_value
