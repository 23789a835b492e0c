SELECT storeid, tdate, sum(units)::BIGINT AS footwear_units_sold
FROM facts
WHERE categoryname = 'Footwear' AND revenue_source = 'Sales'
GROUP BY ALL
