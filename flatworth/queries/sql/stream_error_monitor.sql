SELECT
    model_name,
    make_timestamp(epoch_us(scored_at))::DATE AS scored_day,
    count(miss) AS scored_rows,
    count(*) - count(miss) AS skipped_rows,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss ^ 2)) AS rmse
FROM estimates
GROUP BY 1, 2
