SELECT col_a, col_b, coalesce(abs(r) >= 0.75, false) AS is_candidate, if(is_candidate, abs(r), NULL) AS approx_abs_r
FROM column_pairs
WHERE pos_a < pos_b
