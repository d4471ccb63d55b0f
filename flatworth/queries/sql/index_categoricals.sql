SELECT
    column_name,
    code::INT AS code,
    if(code < 254, category, NULL) AS category,
    sum(row_count)::BIGINT AS row_count,
    count(*) AS value_count
FROM category_codes
GROUP BY 1, 2, 3
