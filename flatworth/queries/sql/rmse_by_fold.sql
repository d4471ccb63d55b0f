SELECT
    *,
    count(*) OVER model::INT AS fold_count,
    avg(rmse) OVER model AS mean_rmse,
    stddev_pop(rmse) OVER model AS std_rmse
FROM (
    SELECT model_name, fold, count(*) AS scored_rows, sqrt(avg(miss ^ 2)) AS rmse
    FROM estimates
    WHERE miss IS NOT NULL
    GROUP BY ALL
)
WINDOW model AS (PARTITION BY model_name)
