WITH coded AS (
    SELECT dataset, id, column_name, if(category IS NULL, NULL, coalesce(code, 254))::INT AS code
    FROM texts
    LEFT JOIN category_codes USING (column_name, category)
),
codes AS (
    PIVOT coded ON column_name IN (
        'town', 'flat_type', 'block', 'street_name', 'storey_range', 'flat_model', 'full_flat_type',
        'residential', 'commercial', 'market_hawker', 'multistorey_carpark', 'precinct_pavilion',
        'postal', 'planning_area', 'mrt_name', 'bus_stop_name', 'pri_sch_name', 'sec_sch_name'
    ) USING any_value(code) GROUP BY dataset, id
),
measures AS (
    SELECT dataset, if(isfinite(COLUMNS(* EXCLUDE dataset)), COLUMNS(* EXCLUDE dataset), NULL)
    FROM (
        SELECT * EXCLUDE (
            tranc_yearmonth, town, flat_type, block, street_name, storey_range, flat_model,
            full_flat_type, address, residential, commercial, market_hawker, multistorey_carpark,
            precinct_pavilion, postal, planning_area, mrt_name, bus_stop_name, pri_sch_name, sec_sch_name,
            mid_storey, floor_area_sqft, lease_commence_date
        )
        FROM both_tables
    )
)
SELECT * FROM codes JOIN measures USING (dataset, id)
