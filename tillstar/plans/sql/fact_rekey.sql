SELECT f.factkey, f.productkey AS old_productkey, coalesce(p.productkey, f.productkey) AS productkey,
    CASE WHEN p.productkey IS NULL THEN 'orphan' WHEN p.productkey = f.productkey THEN 'kept'
        ELSE 'moved' END AS outcome,
    p.productid, p.producttype, p.categoryid, p.valid_from,
    f.tid, f.revenue_source, f.tdate, f.units, f.revenue::DECIMAL(18, 2) AS revenue
FROM staged_facts f
LEFT JOIN repaired_keys k ON k.productkey = f.productkey
LEFT JOIN repaired_products p ON p.productkey = k.surviving_key
