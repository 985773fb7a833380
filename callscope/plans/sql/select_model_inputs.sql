SELECT contact_id, duration, campaign, previous, pdays, emp_var_rate, cons_price_idx, euribor3m, nr_employed, y FROM contacts
