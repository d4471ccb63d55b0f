WITH events AS (
    SELECT DISTINCT
        *,
        if(regexp_full_match(tranc_yearmonth, '[0-9]{4}-(0[1-9]|1[0-2])'), tranc_yearmonth[1:4], NULL)::INT AS sale_year
    FROM resale_feed
),
negatives AS (
    SELECT DISTINCT event_id, id
    FROM (SELECT event_id, id, COLUMNS(* EXCLUDE (event_id, id, resale_price))::VARCHAR FROM resale_feed)
        UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (event_id, id))))
    JOIN table_columns USING (column_name)
    WHERE data_type <> 'VARCHAR' AND try_cast(cell AS DOUBLE) < 0
)
SELECT event_id, 'no_id' AS rule_name, id FROM events WHERE id IS NULL
UNION ALL
SELECT event_id, 'bad_price', id FROM events WHERE (isfinite(resale_price) AND resale_price > 0) IS NOT TRUE
UNION ALL
SELECT event_id, 'bad_month', id FROM events WHERE sale_year IS NULL
UNION ALL
SELECT event_id, 'negative_value', id FROM negatives
UNION ALL
SELECT event_id, 'lease_out_of_range', id FROM events WHERE sale_year - lease_commence_date NOT BETWEEN 0 AND 99
