SELECT * EXCLUDE (productkey, loaded, extracted_at), count(*) AS copies
FROM staged_products
GROUP BY ALL
