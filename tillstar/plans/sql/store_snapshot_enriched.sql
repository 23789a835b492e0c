-- DuckDB divides decimals in floating point, so the average is worked out in whole cents.
SELECT storeid, tdate, total_revenue::DECIMAL(28, 2) AS total_revenue, num_transactions,
    (((total_revenue * 200)::HUGEINT + sign(total_revenue) * num_transactions)
        // (2 * num_transactions) * 0.01)::DECIMAL(28, 2) AS avg_revenue_per_transaction,
    coalesce(footwear_units, 0)::BIGINT AS footwear_units_sold,
    coalesce(local_revenue, 0)::DECIMAL(28, 2) AS local_revenue,
    coalesce(high_value, 0) AS high_value_transactions
FROM (
    SELECT storeid, tdate, sum(revenue) AS total_revenue, count(DISTINCT tid) AS num_transactions
    FROM facts GROUP BY ALL
)
LEFT JOIN (
    SELECT storeid, tdate, sum(units) AS footwear_units
    FROM facts WHERE categoryname = 'Footwear' AND revenue_source = 'Sales' GROUP BY ALL
) USING (storeid, tdate)
LEFT JOIN (
    SELECT storeid, tdate, sum(revenue) AS local_revenue FROM facts WHERE is_local GROUP BY ALL
) USING (storeid, tdate)
LEFT JOIN (
    SELECT storeid, tdate, count(*) AS high_value
    FROM (SELECT storeid, tdate FROM facts GROUP BY storeid, tdate, tid HAVING sum(revenue) > 100)
    GROUP BY ALL
) USING (storeid, tdate)
