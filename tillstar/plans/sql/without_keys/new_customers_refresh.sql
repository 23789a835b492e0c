SELECT customerid, valid_from, customername, customerzip,
    DATE '2030-01-01' AS valid_until, 'C' AS status
FROM (
    SELECT *, DATE '2013-01-01' AS valid_from FROM earlier_customers
    UNION ALL
    SELECT *, DATE '2024-12-31' FROM customers ANTI JOIN earlier_customers USING (customerid)
)
