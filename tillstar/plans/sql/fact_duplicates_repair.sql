SELECT factkey, revenue_source, tid, productid, productkey, tdate, units,
    revenue::DECIMAL(18, 2) AS revenue, removed_rows, removed_revenue
FROM inherited_lines
