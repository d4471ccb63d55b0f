WITH labelled AS (
    SELECT *
    FROM (SELECT id, tranc_year, price, pri_sch_name, sec_sch_name, sector, address FROM train_sales)
        UNPIVOT INCLUDE NULLS (category FOR column_name IN (pri_sch_name, sec_sch_name, sector, address))
),
encoded AS (
    SELECT
        id, column_name, category,
        coalesce(if(category IS NULL, NULL, avg(price) OVER other_years), (SELECT avg(price) FROM train_sales)) AS mean
    FROM labelled
    WINDOW other_years AS (
        PARTITION BY column_name, category ORDER BY tranc_year
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT
    id,
    any_value(category) FILTER (column_name = 'sector') AS postal_sector,
    any_value(mean) FILTER (column_name = 'pri_sch_name') AS pri_sch_name_val,
    any_value(mean) FILTER (column_name = 'sec_sch_name') AS sec_sch_name_val,
    any_value(mean) FILTER (column_name = 'sector') AS postal_sector_val,
    any_value(mean) FILTER (column_name = 'address') AS address_val
FROM encoded
GROUP BY id
