SELECT revenue_source, tid, productid, customerid, storeid, tdate, units, revenue,
    TIMESTAMP '2024-12-31 23:59:59' AS load_ts, true AS loaded
FROM added_facts
WHERE tdate > DATE '2024-12-21' OR NOT EXISTS (FROM earlier_facts)
