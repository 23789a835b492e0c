SELECT revenue_source, tid, productid, tdate, revenue,
    if(added, TIMESTAMP '2024-12-31 23:59:59', TIMESTAMP '2024-12-20 23:59:59') AS load_ts
FROM refreshed_facts
WHERE NOT added OR tdate > DATE '2024-12-20' OR NOT EXISTS (FROM earlier_facts)
