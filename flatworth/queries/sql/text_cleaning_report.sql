SELECT
    column_name,
    count(*) - count(category) AS raw_nulls,
    count(DISTINCT category) AS raw_distinct,
    count(*) - count(nullified) AS nullify_nulls,
    count(DISTINCT nullified) AS nullify_distinct,
    count(*) FILTER (marked = 'missing') AS sentinel_missing,
    count(DISTINCT marked) AS sentinel_distinct
FROM cleaned_texts
GROUP BY column_name
