SELECT *, row_number() OVER (ORDER BY negative_count DESC, column_name)::INT AS place
FROM (SELECT column_name, count(*) FILTER (raw < 0) AS negative_count FROM train_numbers GROUP BY column_name)
