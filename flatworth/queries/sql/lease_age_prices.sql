SELECT
    age AS flat_age_at_sale,
    99 - age AS remaining_lease,
    (age BETWEEN 5 AND 9)::INT AS is_mop_premium,
    (age > 40)::INT AS is_old_lease_cliff,
    count(*) AS sale_count,
    avg(unit_price) AS mean_unit_price,
    avg(unit_price / town_mean) AS mean_town_ratio
FROM (
    SELECT age, price / floor_area_sqm AS unit_price, avg(price / floor_area_sqm) OVER (PARTITION BY town) AS town_mean
    FROM train_sales
    WHERE price > 0 AND floor_area_sqm > 0 AND isfinite(floor_area_sqm) AND age IS NOT NULL
)
GROUP BY age
