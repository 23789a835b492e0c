SELECT customerid, DATE '2024-12-21' AS valid_from, customername, customerzip,
    DATE '2030-01-01' AS valid_until, 'C' AS status, extracted_at IS NOT NULL AS completed
FROM (
    SELECT customerid FROM headers
    WHERE customerid IS NOT NULL AND extracted_at < TIMESTAMP '2024-12-22'
    EXCEPT
    SELECT customerid FROM earlier_customers
)
LEFT JOIN customers USING (customerid)
