-- DuckDB divides decimals in floating point, so the average is worked out in whole cents.
SELECT storeid, tdate, sum(ticket)::DECIMAL(28, 2) AS total_revenue, count(*) AS num_transactions,
    (((total_revenue * 200)::HUGEINT + sign(total_revenue) * num_transactions)
        // (2 * num_transactions) * 0.01)::DECIMAL(28, 2) AS avg_revenue_per_transaction,
    count(*) FILTER (ticket > 100) AS high_value_transactions, bool_or(added) AS refreshed
FROM (
    SELECT storeid, tdate, tid, sum(revenue) AS ticket, bool_or(added) AS added
    FROM refreshed_facts GROUP BY ALL
)
GROUP BY storeid, tdate
