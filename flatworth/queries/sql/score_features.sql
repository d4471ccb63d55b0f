WITH fitted AS (
    SELECT
        id,
        any_value(-filled) FILTER (column_name = 'mall_nearest_distance') AS mall_distance_score,
        any_value(-filled) FILTER (column_name = 'hawker_nearest_distance') AS hawker_distance_score,
        any_value(z) FILTER (column_name = 'cutoff_point') + any_value(z) FILTER (column_name = 'vacancy')
            + any_value(z) FILTER (column_name = 'pri_sch_affiliation')
            - any_value(z) FILTER (column_name = 'pri_sch_nearest_distance') AS school_score
    FROM (
        SELECT *, (x - mean) / scale AS z, coalesce(x, median(x) OVER (PARTITION BY column_name)) AS filled
        FROM train_numbers
        JOIN train_scales USING (column_name)
    )
    GROUP BY id
)
SELECT
    id, malls AS mall_score, hawkers AS hawker_score, mall_distance_score, hawker_distance_score, school_score,
    malls + hawkers AS total_amenity_score,
    mall_distance_score + hawker_distance_score + school_score AS combined_convenience,
    log_age AS age_log, area_by_lease AS area_lease_interaction
FROM train_sales
JOIN fitted USING (id)
