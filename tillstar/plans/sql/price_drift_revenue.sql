SELECT vendorid, month_year, revenue_source, sum(revenue)::DECIMAL(28, 2) AS loaded_revenue,
    sum(historic_revenue)::DECIMAL(28, 2) AS historic_revenue,
    (sum(revenue) - sum(f.historic_revenue))::DECIMAL(28, 2) AS drift,
    count(*) FILTER (revenue <> f.historic_revenue) AS repriced_lines
FROM historic_facts f
GROUP BY vendorid, month_year, revenue_source
