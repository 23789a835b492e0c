SELECT table_name, key_1, key_2, key_3, count(*) AS row_count, has_null
FROM (
    SELECT 'sale_transactions' AS table_name, tid AS key_1, NULL AS key_2, NULL AS key_3,
        tid IS NULL AS has_null
    FROM sale_transactions
    UNION ALL
    SELECT 'rental_transactions', tid, NULL, NULL, tid IS NULL FROM rental_transactions
    UNION ALL
    SELECT 'sold_lines', tid, productid, NULL, tid || productid IS NULL FROM sold_lines
    UNION ALL
    SELECT 'rented_lines', tid, productid, rentaltype, tid || productid || rentaltype IS NULL
    FROM rented_lines
    UNION ALL
    SELECT 'staged_products', productid, producttype, valid_from::VARCHAR,
        productid || producttype || valid_from IS NULL
    FROM staged_products
)
GROUP BY table_name, key_1, key_2, key_3, has_null
HAVING count(*) > 1 OR has_null
