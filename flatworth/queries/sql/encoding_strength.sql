WITH encoded AS (
    SELECT
        column_name, price,
        if(category IS NULL, NULL, avg(price) OVER other_years) AS mean,
        price - coalesce(mean, (SELECT avg(price) FROM train_sales)) AS miss
    FROM priced_texts
    WHERE price IS NOT NULL
    WINDOW other_years AS (
        PARTITION BY column_name, category ORDER BY tranc_year
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT
    column_name,
    count(*) - count(mean) AS fallback_rows,
    sqrt(avg(miss ^ 2)) AS rmse,
    avg(abs(miss)) AS mae,
    if(min(price) = max(price), 1, 1 - avg(miss ^ 2) / var_pop(price)) AS r2
FROM encoded
GROUP BY column_name
