SELECT revenue_source, tid, productid, tdate, units, revenue,
    if(revenue_source = 'Weekly Rental', historic_revenue, revenue) AS restated_revenue
FROM historic_facts
