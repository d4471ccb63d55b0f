SELECT
    model_name,
    count(miss) AS scored_rows,
    count(*) - count(miss) AS skipped_rows,
    sqrt(avg(miss ^ 2)) AS rmse,
    avg(abs(miss)) AS mae,
    if(count(DISTINCT paid) = 1, bool_and(miss = 0)::DOUBLE, 1 - avg(miss ^ 2) / var_pop(paid)) AS r2
FROM (SELECT *, if(miss IS NULL, NULL, paid_price) AS paid FROM estimates)
GROUP BY model_name
