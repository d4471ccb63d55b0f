WITH header AS (
    SELECT unnest(fields) AS column_name, generate_subscripts(fields, 1) AS position
    FROM (SELECT fields FROM csv_lines WHERE dataset = 'train' ORDER BY line_id LIMIT 1)
),
field_values AS (
    SELECT
        *,
        field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
            '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AS is_missing,
        regexp_full_match(field, ' *[+-]?[0-9]+ *') AND try_cast(field AS BIGINT) IS NOT NULL AS is_integer,
        regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_number
    FROM (
        SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS position
        FROM csv_lines
        WHERE dataset = 'train' AND is_good
    )
)
SELECT
    position::INT AS position,
    column_name,
    CASE WHEN count(*) FILTER (NOT is_integer) = 0 THEN 'bigint'
        WHEN bool_and(is_missing OR is_number) THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing) AS present_count
FROM header
LEFT JOIN field_values USING (position)
GROUP BY 1, 2
