SELECT
    strftime(make_timestamp(epoch_us(revised_at)), '%Y-%m') AS revised_month,
    town,
    count(*) AS event_count,
    avg(resale_price) AS mean_price,
    coalesce(any_value(trained), (SELECT avg(price) FROM train_sales)) AS town_te,
    any_value(trained) IS NULL AS is_unseen
FROM (SELECT DISTINCT event_id, revised_at, town, resale_price FROM resale_feed)
LEFT JOIN (SELECT town, avg(price) AS trained FROM train_sales GROUP BY town) USING (town)
WHERE town IS NOT NULL AND isfinite(resale_price) AND resale_price > 0
GROUP BY 1, 2
