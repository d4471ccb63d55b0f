SELECT
    address,
    row_number() OVER (ORDER BY address) - 1 AS code,
    count(*) FILTER (dataset = 'train') AS train_rows,
    count(*) FILTER (dataset = 'test') AS test_rows
FROM (SELECT dataset, coalesce(address, 'nan') AS address FROM both_tables)
GROUP BY address
