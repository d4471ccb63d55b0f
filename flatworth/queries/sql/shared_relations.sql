WITH
-- Relations that the other files build on. They are written for plainness, not for speed.
table_columns AS (
    SELECT replace(table_name, 'resale_', '') AS dataset, column_name, ordinal_position AS position, data_type
    FROM information_schema.columns
    WHERE table_name IN ('resale_train', 'resale_test')
),
both_tables AS (
    SELECT 'train' AS dataset, * FROM resale_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM resale_test
),
-- One row per sale and column other than id, with the value as text.
cells AS (
    SELECT *
    FROM (SELECT dataset, id, COLUMNS(* EXCLUDE (dataset, id))::VARCHAR FROM both_tables)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, id))))
    JOIN table_columns USING (dataset, column_name)
),
numbers AS (
    SELECT dataset, id, column_name, position, try_cast(cell AS DOUBLE) AS raw, if(isfinite(raw), raw, NULL) AS x
    FROM cells
    WHERE data_type <> 'VARCHAR'
),
texts AS (SELECT dataset, id, column_name, cell AS category FROM cells WHERE data_type = 'VARCHAR'),
train_numbers AS (SELECT * FROM numbers WHERE dataset = 'train'),
train_texts AS (SELECT * FROM texts WHERE dataset = 'train'),
train_scales AS (
    SELECT column_name, count(x) AS present_count, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM train_numbers
    GROUP BY ALL
),
-- The training text after each of the two cleanings.
cleaned_texts AS (
    SELECT
        *,
        lower(regexp_replace(category, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS normalized,
        if(normalized IN ('nan', 'none', 'null', ''), NULL, normalized) AS nullified,
        if(coalesce(category, '') IN ('nan', 'none', 'null', ''), 'missing', normalized) AS marked
    FROM train_texts
),
-- Both tables with a finite price and the features that others derive from.
sales AS (
    SELECT
        *,
        if(isfinite(resale_price), resale_price, NULL) AS price,
        regexp_full_match(tranc_yearmonth, '[0-9]{4}-(0[1-9]|1[0-2])') AS is_dated,
        if(is_dated, try_cast(tranc_yearmonth[1:4] AS INT), NULL) AS sale_year,
        if(is_dated, try_cast(tranc_yearmonth[6:7] AS INT), NULL) AS sale_month,
        sale_year - lease_commence_date AS age,
        CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN
            2 * 6371 * asin(sqrt(least(1, abs(
                sin(radians(1.2830 - latitude) / 2) ^ 2
                + cos(radians(latitude)) * cos(radians(1.2830)) * sin(radians(103.8513 - longitude) / 2) ^ 2
            ))))
        END AS km_to_centre,
        CASE WHEN isfinite(mrt_nearest_distance) AND mrt_nearest_distance > -1
            THEN km_to_centre * ln(1 + mrt_nearest_distance) END AS friction,
        CASE WHEN age > -1 THEN ln(1 + age) END AS log_age,
        CASE WHEN age < 100 AND isfinite(floor_area_sqm) THEN floor_area_sqm * ln(100 - age) END AS area_by_lease,
        3 * if(isfinite(mall_within_500m), mall_within_500m, 0)
            + 2 * if(isfinite(mall_within_1km), mall_within_1km, 0)
            + if(isfinite(mall_within_2km), mall_within_2km, 0) AS malls,
        3 * if(isfinite(hawker_within_500m), hawker_within_500m, 0)
            + 2 * if(isfinite(hawker_within_1km), hawker_within_1km, 0)
            + if(isfinite(hawker_within_2km), hawker_within_2km, 0) AS hawkers,
        lpad(coalesce(postal, ''), 6, '0')[1:2] AS sector
    FROM both_tables
),
train_sales AS (SELECT * FROM sales WHERE dataset = 'train'),
priced_texts AS (SELECT t.*, s.price, s.tranc_year FROM train_texts t JOIN train_sales s USING (id)),
category_means AS (
    SELECT column_name, category, count(*) AS row_count, avg(price) AS mean_price
    FROM priced_texts
    WHERE category IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
-- Every training value with its rank by frequency, and its code if it is among the 254 most frequent.
category_codes AS (
    SELECT *, if(place <= 254, row_number() OVER (PARTITION BY column_name, place <= 254 ORDER BY category) - 1, 254)
        AS code
    FROM (
        SELECT column_name, category, count(*) AS row_count,
            row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
        FROM train_texts
        WHERE category IS NOT NULL
        GROUP BY column_name, category
    )
),
-- Every ordered pair of numeric training columns.
column_pairs AS (
    SELECT
        a.column_name AS col_a, b.column_name AS col_b, a.position AS pos_a, b.position AS pos_b,
        count(a.x = b.x) AS overlap_rows,
        CASE WHEN min(a.x) FILTER (b.x IS NOT NULL) < max(a.x) FILTER (b.x IS NOT NULL)
            AND min(b.x) FILTER (a.x IS NOT NULL) < max(b.x) FILTER (a.x IS NOT NULL)
            THEN corr(a.x, b.x) END AS r,
        count(*) FILTER (abs(a.x - b.x) > 1e-8 + 1e-5 * abs(b.x)) AS differing_rows,
        count(*) FILTER ((a.x IS NULL) <> (b.x IS NULL)) AS one_sided_rows,
        bool_and(a.x = b.x) AS identical
    FROM train_numbers a
    JOIN train_numbers b USING (id)
    GROUP BY 1, 2, 3, 4
),
ranked_pairs AS (
    SELECT col_a, col_b, abs(r) AS abs_r, row_number() OVER (ORDER BY round(abs(r), 6) DESC, pos_a, pos_b)::INT AS place
    FROM column_pairs
    WHERE pos_a < pos_b AND r IS NOT NULL
),
-- The distinct price deciles, as one sorted list.
price_edges AS (
    SELECT coalesce(list(DISTINCT edge ORDER BY edge), []) AS edges
    FROM (
        SELECT k * (len(prices) - 1) AS tenths, prices[tenths // 10 + 1] AS below,
            below + (coalesce(prices[tenths // 10 + 2], below) - below) * (tenths % 10) / 10 AS edge
        FROM (
            SELECT list(price ORDER BY price) AS prices, unnest(range(11)) AS k
            FROM train_sales
            WHERE price IS NOT NULL
        )
    )
    WHERE edge IS NOT NULL
),
estimates AS (
    SELECT *, if(isfinite(estimate) AND isfinite(paid_price), estimate - paid_price, NULL) AS miss
    FROM validation_log
),
-- The raw CSV lines with their unquoted fields, and whether each is a good record.
csv_fields AS (
    SELECT
        *,
        line = first(line) OVER (PARTITION BY dataset ORDER BY line_id) AS is_header,
        [
            if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM (SELECT 'train' AS dataset, * FROM train_csv UNION ALL SELECT 'test', * FROM test_csv)
),
csv_lines AS (
    SELECT
        *,
        NOT is_header AND line <> ''
            AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)*')
            AND len(fields) = first(len(fields)) OVER (PARTITION BY dataset ORDER BY line_id) AS is_good
    FROM csv_fields
)
