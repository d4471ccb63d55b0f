WITH summary AS (
    SELECT dataset, column_name, 1 - count(x) / count(*) AS missing_share, avg(x) AS mean, median(x) AS middle,
        min(x) AS low, max(x) AS high
    FROM numbers
    GROUP BY dataset, column_name
)
SELECT
    a.column_name,
    a.missing_share AS train_missing_share, b.missing_share AS test_missing_share,
    a.mean AS train_mean, b.mean AS test_mean,
    a.middle AS train_median, b.middle AS test_median,
    a.low AS train_min, a.high AS train_max,
    (
        SELECT count(*) FROM numbers n
        WHERE n.dataset = 'test' AND n.column_name = a.column_name AND n.x NOT BETWEEN a.low AND a.high
    ) AS test_outside
FROM summary a
JOIN summary b ON a.column_name = b.column_name AND a.dataset = 'train' AND b.dataset = 'test'
