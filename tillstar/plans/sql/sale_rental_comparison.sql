SELECT productid,
    sum(if(revenue_source = 'Sales', units, 0))::BIGINT AS items_sold,
    sum(if(revenue_source = 'Sales', revenue, 0))::DECIMAL(28, 2) AS sales_revenue,
    sum(if(revenue_source = 'Daily Rental', units, 0))::BIGINT AS days_rented,
    sum(if(revenue_source = 'Daily Rental', revenue, 0))::DECIMAL(28, 2) AS daily_revenue,
    sum(if(revenue_source = 'Weekly Rental', units, 0))::BIGINT AS weeks_rented,
    sum(if(revenue_source = 'Weekly Rental', revenue, 0))::DECIMAL(28, 2) AS weekly_revenue,
    (to_buy + per_day - 1) // per_day AS break_even_days
FROM facts
LEFT JOIN (
    SELECT productid, (productprice * 100)::BIGINT AS to_buy FROM catalogue WHERE productprice > 0
) USING (productid)
LEFT JOIN (
    SELECT productid, (productpricedaily * 100)::BIGINT AS per_day
    FROM catalogue WHERE productpricedaily > 0
) USING (productid)
GROUP BY productid, to_buy, per_day
