SELECT col_a, col_b, overlap_rows, r FROM column_pairs
