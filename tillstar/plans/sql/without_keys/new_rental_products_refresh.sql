SELECT * EXCLUDE (producttype) FROM new_product_prices WHERE producttype = 'Rental'
