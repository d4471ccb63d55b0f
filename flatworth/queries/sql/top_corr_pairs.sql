SELECT * FROM ranked_pairs WHERE place <= 20
