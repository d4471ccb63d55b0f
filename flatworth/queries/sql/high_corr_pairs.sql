SELECT
    col_a, col_b, abs(r) AS abs_r, overlap_rows,
    identical AS identical_on_overlap,
    differing_rows = 0 AS close_on_overlap,
    count(*) OVER ()::INT AS pair_count
FROM column_pairs
WHERE pos_a < pos_b AND abs(r) >= 0.95
