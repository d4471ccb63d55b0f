SELECT id, hdb_age, year_completed FROM resale_train WHERE hdb_age IS NOT NULL AND year_completed IS NOT NULL
