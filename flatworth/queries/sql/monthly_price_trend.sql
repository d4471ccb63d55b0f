SELECT
    coalesce(nullified, 'missing') AS town,
    sale_year AS year,
    sale_month AS month,
    sale_year + sale_month / 12 AS time_index,
    (time_index > 2019.4)::INT AS is_post_2019_rules,
    (time_index > 2020.5)::INT AS is_covid_surge,
    count(*) AS sale_count,
    avg(price) AS mean_price,
    median(price) AS median_price
FROM train_sales
JOIN cleaned_texts USING (id)
WHERE column_name = 'town' AND is_dated AND price IS NOT NULL
GROUP BY 1, 2, 3
