SELECT *
FROM (
    SELECT storeid, tdate, sum(revenue)::DECIMAL(28, 2) AS local_revenue,
        count(DISTINCT tid) AS local_transactions
    FROM facts WHERE is_local GROUP BY ALL
)
FULL JOIN (
    SELECT storeid, tdate, sum(revenue)::DECIMAL(28, 2) AS footwear_revenue,
        sum(units)::BIGINT AS footwear_units
    FROM facts WHERE categoryname = 'Footwear' GROUP BY ALL
) USING (storeid, tdate)
