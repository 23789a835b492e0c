SELECT revenue_source, tid, productid, customerid, storeid, tdate, units, revenue,
    tid IN (SELECT tid FROM earlier_facts) AS known_transaction,
    TIMESTAMP '2024-12-31 23:59:59' AS load_ts
FROM added_facts
