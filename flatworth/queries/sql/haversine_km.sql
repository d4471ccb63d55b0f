SELECT
    id,
    CASE WHEN isfinite(latitude + longitude + bus_stop_latitude + bus_stop_longitude) THEN
        2 * 6371 * asin(sqrt(least(1, abs(
            sin(radians(bus_stop_latitude - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(bus_stop_latitude))
                * sin(radians(bus_stop_longitude - longitude) / 2) ^ 2
        ))))
    END AS dist_to_bus_stop,
    km_to_centre AS dist_to_cbd
FROM train_sales
