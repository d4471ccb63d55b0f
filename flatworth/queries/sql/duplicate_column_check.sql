SELECT
    col_a, col_b, overlap_rows, differing_rows, one_sided_rows,
    differing_rows = 0 AND one_sided_rows = 0 AS close_everywhere,
    if(overlap_rows > 0, differing_rows = 0, NULL) AS close_on_overlap
FROM column_pairs
WHERE (col_a, col_b) IN (
    ('lease_commence_date', 'hdb_age'), ('mid_storey', 'mid'), ('floor_area_sqm', 'floor_area_sqft')
)
