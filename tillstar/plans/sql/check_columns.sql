WITH declared (table_name, column_name, width) AS (
    VALUES ('customer_accounts', 'customerid', 7), ('customer_accounts', 'customername', 15),
        ('customer_accounts', 'customerzip', 5),
        ('retail_stores', 'storeid', 3), ('retail_stores', 'storezip', 5),
        ('store_regions', 'regionid', 3), ('store_regions', 'regionname', 15),
        ('product_vendors', 'vendorid', 3), ('product_vendors', 'vendorname', 25),
        ('product_categories', 'categoryid', 2), ('product_categories', 'categoryname', 25),
        ('sale_products', 'productname', 25), ('rental_products', 'productname', 25),
        ('sale_transactions', 'tid', 8), ('sale_transactions', 'customerid', 7),
        ('sale_transactions', 'storeid', 3), ('sale_transactions', 'tdate', NULL),
        ('rental_transactions', 'tid', 8), ('rental_transactions', 'customerid', 7),
        ('rental_transactions', 'storeid', 3), ('rental_transactions', 'tdate', NULL),
        ('sold_lines', 'noofitems', NULL), ('sold_lines', 'revenue', NULL),
        ('rented_lines', 'duration', NULL)
),
delivered AS (
    SELECT 'customer_accounts' AS table_name, * FROM customer_accounts
    UNION ALL BY NAME SELECT 'retail_stores' AS table_name, * FROM retail_stores
    UNION ALL BY NAME SELECT 'store_regions' AS table_name, * FROM store_regions
    UNION ALL BY NAME SELECT 'product_vendors' AS table_name, * FROM product_vendors
    UNION ALL BY NAME SELECT 'product_categories' AS table_name, * FROM product_categories
    UNION ALL BY NAME SELECT 'sale_products' AS table_name, productname FROM sale_products
    UNION ALL BY NAME SELECT 'rental_products' AS table_name, productname FROM rental_products
    UNION ALL BY NAME SELECT 'sale_transactions' AS table_name, * FROM sale_transactions
    UNION ALL BY NAME SELECT 'rental_transactions' AS table_name, * FROM rental_transactions
    UNION ALL BY NAME SELECT 'rented_lines' AS table_name, duration FROM rented_lines
    UNION ALL BY NAME
    SELECT 'sold_lines' AS table_name, noofitems,
        noofitems::DECIMAL(20, 0) * productprice AS revenue
    FROM sold_lines LEFT JOIN (FROM catalogue WHERE producttype = 'Sales') USING (productid)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM delivered)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT d.table_name, d.column_name, count(c.column_name) AS row_count,
    count(c.column_name) - count(cell) AS null_count,
    count(*) FILTER (length(cell) > width
        OR d.column_name = 'revenue' AND abs(TRY_CAST(cell AS DECIMAL(28, 2))) > 9999999.99)
        AS oversize_count
FROM declared d
LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name
