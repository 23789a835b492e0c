WITH classified AS (
    SELECT 'sale_products' AS child_table, vendorid, categoryid FROM sale_products
    UNION ALL SELECT 'rental_products', vendorid, categoryid FROM rental_products
    UNION ALL SELECT 'staged_products', vendorid, categoryid FROM staged_products
),
delivered_headers AS (
    SELECT 'sale_transactions' AS child_table, customerid, storeid FROM sale_transactions
    UNION ALL SELECT 'rental_transactions', customerid, storeid FROM rental_transactions
)
SELECT *, count(*) AS row_count
FROM (
    SELECT 'sold_lines' AS child_table, 'tid' AS child_column, tid AS missing_value
    FROM sold_lines ANTI JOIN sale_transactions USING (tid)
    UNION ALL SELECT 'sold_lines', 'productid', productid
    FROM sold_lines ANTI JOIN sale_products USING (productid)
    UNION ALL SELECT 'rented_lines', 'tid', tid
    FROM rented_lines ANTI JOIN rental_transactions USING (tid)
    UNION ALL SELECT 'rented_lines', 'productid', productid
    FROM rented_lines ANTI JOIN rental_products USING (productid)
    UNION ALL SELECT child_table, 'customerid', customerid
    FROM delivered_headers ANTI JOIN customer_accounts USING (customerid)
    UNION ALL SELECT child_table, 'storeid', storeid
    FROM delivered_headers ANTI JOIN retail_stores USING (storeid)
    UNION ALL SELECT child_table, 'vendorid', vendorid
    FROM classified ANTI JOIN product_vendors USING (vendorid)
    UNION ALL SELECT child_table, 'categoryid', categoryid
    FROM classified ANTI JOIN product_categories USING (categoryid)
    UNION ALL SELECT 'retail_stores', 'regionid', regionid
    FROM retail_stores ANTI JOIN store_regions USING (regionid)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
