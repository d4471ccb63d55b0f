SELECT * FROM resale_train ORDER BY id LIMIT 5
