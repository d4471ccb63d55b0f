WITH counts AS (
    SELECT column_name, category, count(category) FILTER (dataset = 'train') AS train_rows,
        count(category) FILTER (dataset = 'test') AS test_rows
    FROM texts
    GROUP BY column_name, category
)
SELECT
    column_name,
    count(*) FILTER (train_rows > 0) AS train_distinct,
    count(*) FILTER (test_rows > 0) AS test_distinct,
    train_distinct > 255 AS over_limit,
    count(*) FILTER (train_rows = 0 AND test_rows > 0) AS unseen_values,
    sum(if(train_rows = 0, test_rows, 0))::BIGINT AS unseen_rows,
    first(category ORDER BY train_rows DESC, category) FILTER (train_rows > 0) AS top_value,
    max(train_rows) AS top_rows
FROM counts
GROUP BY column_name
