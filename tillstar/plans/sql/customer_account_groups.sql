WITH RECURSIVE signed AS (
    SELECT DISTINCT customerid, trim(customerzip, ' ') AS zip,
        translate(trim(customername, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM customer_accounts
    WHERE zip <> '' AND name <> ''
),
reachable (customerid, other) AS (
    SELECT customerid, customerid FROM customers
    UNION
    SELECT r.customerid, b.customerid
    FROM reachable r
    JOIN signed a ON a.customerid = r.other
    JOIN signed b ON b.name = a.name AND b.zip = a.zip
)
SELECT customerid, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customerid
