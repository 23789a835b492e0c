SELECT storeid, month_year, sum(revenue)::DECIMAL(28, 2) AS total_revenue,
    sum(if(is_local, revenue, 0))::DECIMAL(28, 2) AS local_revenue_now,
    sum(if(left(d.customerzip, 2) = left(storezip, 2), revenue, 0))::DECIMAL(28, 2)
        AS local_revenue_then
FROM facts f
ASOF JOIN customer_days d ON d.customerid = f.customerid AND f.tdate >= d.in_force_from
GROUP BY ALL
