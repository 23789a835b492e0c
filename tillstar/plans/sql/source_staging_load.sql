SELECT table_name, extracted_at::DATE AS extract_date, sum(copies)::BIGINT AS delivered_rows,
    count(*) AS staged_rows, sum(copies - 1)::BIGINT AS repeated_rows
FROM (
    SELECT *, count(*) AS copies
    FROM (
        SELECT 'customer_accounts' AS table_name, * FROM customer_accounts
        UNION ALL BY NAME SELECT 'sale_products' AS table_name, * FROM sale_products
        UNION ALL BY NAME SELECT 'rental_products' AS table_name, * FROM rental_products
        UNION ALL BY NAME SELECT 'sale_transactions' AS table_name, * FROM sale_transactions
        UNION ALL BY NAME SELECT 'sold_lines' AS table_name, * FROM sold_lines
        UNION ALL BY NAME SELECT 'rental_transactions' AS table_name, * FROM rental_transactions
        UNION ALL BY NAME SELECT 'rented_lines' AS table_name, * FROM rented_lines
    )
    GROUP BY ALL
)
GROUP BY ALL
