SELECT * FROM resale_test
