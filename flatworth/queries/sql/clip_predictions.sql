SELECT
    sale_id,
    fold,
    exp(CASE side WHEN 'low' THEN low WHEN 'high' THEN high WHEN 'no' THEN log_estimate END) - 1 AS predicted_price,
    side AS clipped
FROM (
    SELECT
        *,
        CASE WHEN log_estimate IS NULL OR isnan(log_estimate) OR low IS NULL THEN NULL
            WHEN log_estimate < low THEN 'low' WHEN log_estimate > high THEN 'high' ELSE 'no' END AS side
    FROM (
        SELECT
            *,
            (SELECT ln(1 + min(price)) FROM train_sales WHERE price > 0) AS low,
            (SELECT ln(1 + max(price)) FROM train_sales WHERE price > 0) AS high
        FROM fold_output_log
    )
)
