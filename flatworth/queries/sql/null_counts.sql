SELECT *, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS place
FROM (
    SELECT
        column_name,
        count(*) FILTER (cell IS NULL OR data_type = 'DOUBLE' AND isnan(try_cast(cell AS DOUBLE))) AS null_count,
        null_count / count(*) AS null_share
    FROM cells
    WHERE dataset = 'train'
    GROUP BY column_name
)
