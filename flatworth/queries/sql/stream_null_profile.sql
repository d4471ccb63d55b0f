SELECT
    make_timestamp(epoch_us(received_at))::DATE AS received_day,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL OR data_type = 'DOUBLE' AND isnan(try_cast(cell AS DOUBLE))) AS null_count,
    count(*) FILTER (data_type <> 'VARCHAR' AND try_cast(cell AS DOUBLE) < 0) AS negative_count
FROM (SELECT received_at, COLUMNS(* EXCLUDE (event_id, received_at, revised_at))::VARCHAR FROM resale_feed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE received_at)))
JOIN table_columns USING (column_name)
WHERE dataset = 'train'
GROUP BY 1, 2
