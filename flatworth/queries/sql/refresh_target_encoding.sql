WITH corrections AS (
    SELECT id, town, flat_model, planning_area, mrt_name, resale_price
    FROM resale_feed
    WHERE id IS NOT NULL AND isfinite(resale_price) AND resale_price > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, event_id DESC) = 1
),
corrected AS (
    SELECT * FROM corrections
    UNION ALL
    SELECT id, town, flat_model, planning_area, mrt_name, resale_price
    FROM resale_train
    WHERE isfinite(resale_price) AND id NOT IN (SELECT id FROM corrections)
),
refitted AS (
    SELECT column_name, category, count(*) AS row_count, avg(resale_price) AS mean_price
    FROM corrected UNPIVOT (category FOR column_name IN (town, flat_model, planning_area, mrt_name))
    GROUP BY ALL
)
SELECT
    refitted.*,
    category_means.mean_price AS previous_mean,
    (SELECT avg(resale_price) FROM corrected) AS overall_mean
FROM refitted
LEFT JOIN category_means USING (column_name, category)
