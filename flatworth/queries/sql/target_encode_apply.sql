WITH encoded AS (
    SELECT id, column_name, coalesce(mean_price, (SELECT avg(price) FROM train_sales)) AS mean
    FROM texts
    LEFT JOIN category_means USING (column_name, category)
    WHERE dataset = 'test'
)
SELECT * FROM (
    PIVOT encoded ON column_name IN (
        'tranc_yearmonth', 'town', 'flat_type', 'block', 'street_name', 'storey_range', 'flat_model',
        'full_flat_type', 'address', 'residential', 'commercial', 'market_hawker', 'multistorey_carpark',
        'precinct_pavilion', 'postal', 'planning_area', 'mrt_name', 'bus_stop_name', 'pri_sch_name',
        'sec_sch_name'
    ) USING any_value(mean) AS te GROUP BY id
)
