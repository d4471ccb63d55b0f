SELECT * FROM train_scales WHERE column_name <> 'resale_price'
