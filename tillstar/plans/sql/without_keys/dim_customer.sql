SELECT customerid, customername, customerzip,
    DATE '2013-01-01' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
FROM customers
