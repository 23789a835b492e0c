SELECT storeid, tdate, sum(revenue)::DECIMAL(28, 2) AS footwear_revenue,
    sum(units)::BIGINT AS footwear_units
FROM facts
WHERE categoryname = 'Footwear'
GROUP BY ALL
