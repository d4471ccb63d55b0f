SELECT
    column_name,
    bool_and(raw IS NULL OR isnan(raw) OR raw IN (0, 1)) AS is_flag,
    bool_and(coalesce(raw IN (0, 1), false)) AS is_strict_flag
FROM train_numbers
GROUP BY column_name
