SELECT
    model_name,
    len([edge FOR edge IN edges[2:len(edges) - 1] IF edge < paid_price])::INT AS bin,
    count(*) AS scored_rows,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss ^ 2)) AS rmse
FROM (SELECT *, (SELECT edges FROM price_edges) AS edges FROM estimates)
WHERE miss IS NOT NULL
GROUP BY 1, 2
