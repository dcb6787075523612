SELECT * FROM cube_counts
