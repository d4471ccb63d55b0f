SELECT *, (SELECT avg(price) FROM train_sales) AS overall_mean FROM category_means
