SELECT
    column_name,
    lower(data_type) AS source_type,
    CASE WHEN count(*) FILTER (NOT isnan(raw) AND raw NOT IN (0, 1)) = 0 THEN 'tinyint'
        WHEN data_type = 'BIGINT' OR bool_and(coalesce(x = try_cast(x AS BIGINT), false)) THEN 'bigint'
        ELSE 'double' END AS narrow_type
FROM train_numbers
JOIN table_columns USING (dataset, column_name)
GROUP BY column_name, data_type
