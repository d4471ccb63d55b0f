WITH words AS (
    PIVOT cleaned_texts ON column_name IN (
        'tranc_yearmonth', 'town', 'flat_type', 'block', 'flat_model', 'commercial',
        'multistorey_carpark', 'postal', 'planning_area', 'mrt_name', 'pri_sch_name', 'sec_sch_name'
    ) USING any_value(marked) GROUP BY id
),
measures AS (
    SELECT if(isfinite(COLUMNS(*)), COLUMNS(*), 0)
    FROM (
        SELECT * EXCLUDE (
            tranc_yearmonth, town, flat_type, block, street_name, storey_range, flat_model,
            full_flat_type, address, residential, commercial, market_hawker, multistorey_carpark,
            precinct_pavilion, postal, planning_area, mrt_name, bus_stop_name, pri_sch_name, sec_sch_name,
            mid_storey, floor_area_sqft, lease_commence_date, bus_stop_latitude, bus_stop_longitude
        )
        FROM resale_train
    )
)
SELECT * FROM words JOIN measures USING (id)
