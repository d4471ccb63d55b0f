WITH engineered AS (
    SELECT
        ln(1 + price) AS y, sale_year + sale_month / 12 AS time_index, age::DOUBLE AS flat_age_at_sale,
        log_age AS age_log, area_by_lease AS area_lease_interaction, km_to_centre AS dist_to_cbd,
        friction AS convenience_friction, malls AS mall_score, hawkers AS hawker_score
    FROM train_sales
    WHERE price > 0
)
SELECT
    feature_name,
    count(x) AS overlap_rows,
    if(min(x) < max(x) AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL), corr(x, y), NULL) AS r
FROM engineered UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE y)))
GROUP BY feature_name
