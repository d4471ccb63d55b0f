WITH encoded AS (
    SELECT id, column_name, coalesce(mean_price, (SELECT avg(price) FROM train_sales)) AS mean
    FROM texts
    LEFT JOIN category_means USING (column_name, category)
    WHERE dataset = 'test'
),
encodings AS (
    PIVOT encoded ON column_name IN (
        'town', 'flat_model', 'planning_area', 'mrt_name'
    ) USING any_value(mean) AS te GROUP BY id
),
located AS (
    SELECT
        id, km_to_centre, friction,
        CASE WHEN isfinite(cutoff_point) THEN cutoff_point
            ELSE (SELECT median(x) FROM train_numbers WHERE column_name = 'cutoff_point') END AS cutoff
    FROM sales
    WHERE dataset = 'test'
)
SELECT
    id, cutoff AS cutoff_point, km_to_centre AS dist_to_cbd,
    cutoff ^ 2 / (km_to_centre + 1) AS prestige_cbd_interaction, friction AS convenience_friction,
    town_te, flat_model_te, planning_area_te, mrt_name_te
FROM located
JOIN encodings USING (id)
