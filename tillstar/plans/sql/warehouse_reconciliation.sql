SELECT coalesce(s.month_year, r.month_year) AS month_year, revenue_source,
    CASE
        WHEN s.revenue = r.revenue THEN 'equal' WHEN s.revenue <> r.revenue THEN 'repriced'
        WHEN s.revenue IS NULL THEN 'missing' ELSE 'surplus'
    END AS outcome,
    count(*) AS line_count,
    coalesce(sum(s.revenue), 0)::DECIMAL(28, 2) AS stored_revenue,
    coalesce(sum(r.revenue), 0)::DECIMAL(28, 2) AS rebuilt_revenue
FROM earlier_facts s FULL JOIN facts r USING (revenue_source, tid, productid)
GROUP BY ALL
