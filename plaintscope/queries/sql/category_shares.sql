SELECT * FROM category_counts
