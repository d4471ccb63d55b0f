SELECT sale_id AS id, count(fold_price)::INT AS fold_count, avg(fold_price) AS predicted_price
FROM (
    SELECT sale_id, avg(exp(log_estimate) - 1) FILTER (isfinite(log_estimate) AND isfinite(exp(log_estimate)))
        AS fold_price
    FROM fold_output_log
    GROUP BY sale_id, fold
)
GROUP BY sale_id
