SELECT * FROM (
    PIVOT cleaned_texts ON column_name IN (
        'tranc_yearmonth', 'town', 'flat_type', 'block', 'street_name', 'storey_range', 'flat_model',
        'full_flat_type', 'address', 'residential', 'commercial', 'market_hawker', 'multistorey_carpark',
        'precinct_pavilion', 'postal', 'planning_area', 'mrt_name', 'bus_stop_name', 'pri_sch_name',
        'sec_sch_name'
    ) USING any_value(nullified) GROUP BY id
)
