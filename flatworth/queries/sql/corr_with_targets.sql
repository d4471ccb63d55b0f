SELECT col_a AS target_feature, col_b AS other_feature, overlap_rows, abs(r) AS correlation
FROM column_pairs
WHERE (col_a LIKE '%within%' OR col_a = 'mall_nearest_distance') AND col_a <> col_b AND overlap_rows >= 2
