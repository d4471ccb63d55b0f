WITH filled AS (SELECT *, coalesce(x, median(x) OVER (PARTITION BY dataset, column_name)) AS full_x FROM numbers)
SELECT * FROM (
    PIVOT filled ON column_name IN (
        'cutoff_point', 'vacancy', 'mall_nearest_distance', 'hawker_nearest_distance'
    ) USING any_value(full_x) GROUP BY dataset, id
)
