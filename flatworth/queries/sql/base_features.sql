WITH measures AS (
    SELECT if(isfinite(COLUMNS(*)), COLUMNS(*), NULL)
    FROM (
        SELECT
            id, floor_area_sqm, resale_price, floor_area_sqft, latitude, longitude, mall_nearest_distance,
            mall_within_500m, mall_within_1km, mall_within_2km, hawker_nearest_distance,
            hawker_within_500m, hawker_within_1km, hawker_within_2km, mrt_nearest_distance,
            bus_stop_latitude, bus_stop_longitude, pri_sch_nearest_distance, sec_sch_nearest_dist,
            vacancy, cutoff_point
        FROM resale_train
    )
),
filled AS (
    SELECT * REPLACE (
        coalesce(vacancy, median(vacancy) OVER ()) AS vacancy,
        coalesce(cutoff_point, median(cutoff_point) OVER ()) AS cutoff_point
    )
    FROM measures
)
SELECT
    filled.*,
    town, flat_type, block, street_name, flat_model, lease_commence_date, tranc_year, tranc_month,
    mid_storey, hdb_age, year_completed, one_room_sold, two_room_sold, three_room_sold, four_room_sold,
    five_room_sold, multigen_sold, studio_apartment_sold, one_room_rental, two_room_rental,
    three_room_rental, other_room_rental, planning_area, mrt_name, bus_stop_name, pri_sch_name,
    sec_sch_name, affiliation,
    if(COLUMNS('^(residential|commercial|market_hawker|multistorey_carpark|precinct_pavilion)$') = 'Y', 1, 0),
    if(pri_sch_affiliation = 1, 1, 0) AS pri_sch_affiliation,
    coalesce(exec_sold, 0) AS exec_sold,
    CASE WHEN age < 100 THEN ln(100 - age) WHEN age >= 100 THEN 0 END AS lease_log,
    sale_year AS year,
    sale_month AS month,
    sale_year + sale_month / 12 AS time_index,
    if(time_index > 2019.4, 1, 0) AS is_post_2019_rules,
    if(time_index > 2020.5, 1, 0) AS is_covid_surge,
    age AS flat_age_at_sale,
    99 - age AS remaining_lease,
    age ^ 2 AS age_squared,
    if(age BETWEEN 5 AND 9, 1, 0) AS is_mop_premium,
    km_to_centre AS dist_to_cbd,
    filled.cutoff_point ^ 2 / (km_to_centre + 1) AS prestige_cbd_interaction,
    filled.cutoff_point ^ 2 / nullif(filled.sec_sch_nearest_dist + 0.5, 0) AS sec_sch_prestige_index,
    friction AS convenience_friction,
    sector AS postal_sector
FROM train_sales
JOIN filled USING (id)
