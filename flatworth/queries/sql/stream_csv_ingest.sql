SELECT
    file_name,
    count(*) FILTER (is_good) AS accepted_lines,
    count(*) FILTER (NOT is_good AND NOT is_header AND line <> '') AS rejected_lines,
    count(*) FILTER (is_header OR line = '') AS skipped_lines,
    count(*) FILTER (
        is_good AND regexp_full_match(fields[11], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND try_cast(fields[11] AS DOUBLE) > 0 AND isfinite(try_cast(fields[11] AS DOUBLE))
    ) AS priced_lines
FROM csv_lines
WHERE dataset = 'train'
GROUP BY file_name
