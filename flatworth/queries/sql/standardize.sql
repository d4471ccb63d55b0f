WITH scaled AS (
    SELECT id, column_name, (x - mean) / scale AS z FROM numbers JOIN train_scales USING (column_name)
    WHERE dataset = 'test'
)
SELECT * FROM (
    PIVOT scaled ON column_name IN (
        'floor_area_sqm', 'lease_commence_date', 'tranc_year', 'tranc_month', 'mid_storey', 'mid',
        'floor_area_sqft', 'hdb_age', 'year_completed', 'one_room_sold', 'two_room_sold',
        'three_room_sold', 'four_room_sold', 'five_room_sold', 'exec_sold', 'multigen_sold',
        'studio_apartment_sold', 'one_room_rental', 'two_room_rental', 'three_room_rental',
        'other_room_rental', 'latitude', 'longitude', 'mall_nearest_distance', 'mall_within_500m',
        'mall_within_1km', 'mall_within_2km', 'hawker_nearest_distance', 'hawker_within_500m',
        'hawker_within_1km', 'hawker_within_2km', 'mrt_nearest_distance', 'bus_stop_latitude',
        'bus_stop_longitude', 'pri_sch_nearest_distance', 'vacancy', 'pri_sch_affiliation',
        'sec_sch_nearest_dist', 'cutoff_point', 'affiliation'
    ) USING any_value(z) GROUP BY id
)
