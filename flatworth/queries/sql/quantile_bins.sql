SELECT
    id,
    if(price IS NULL OR len(edges) < 2, NULL, len([edge FOR edge IN edges[2:] IF edge < price]))::INT AS bin,
    edges[bin + 1] AS lower_edge,
    edges[bin + 2] AS upper_edge
FROM (SELECT id, price, (SELECT edges FROM price_edges) AS edges FROM train_sales)
