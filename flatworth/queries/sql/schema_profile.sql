SELECT
    dataset,
    column_name,
    position::INT AS position,
    CASE data_type WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float' ELSE 'text' END AS kind,
    count(*) OVER (PARTITION BY dataset, data_type)::INT AS kind_columns,
    (SELECT count(*) FROM both_tables t WHERE t.dataset = c.dataset) AS row_count,
    count(*) OVER (PARTITION BY dataset)::INT AS column_count,
    count(*) OVER (PARTITION BY column_name) = 2 AS in_both
FROM table_columns c
