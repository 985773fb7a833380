SELECT * FROM contacts WHERE poutcome = 'success' AND y = 1
