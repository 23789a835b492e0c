SELECT h.customerid, count(*) AS early_transactions, min(h.extracted_at)::DATE AS first_needed,
    f.extracted_at::DATE AS resolved_on, f.customername, f.customerzip,
    (resolved_on - first_needed)::INTEGER AS days_waiting
FROM headers h
LEFT JOIN (
    SELECT * FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY extracted_at) = 1
) f ON f.customerid = h.customerid
WHERE h.customerid IS NOT NULL AND NOT EXISTS (
    FROM customer_accounts c
    WHERE c.customerid = h.customerid AND c.extracted_at::DATE <= h.extracted_at::DATE
)
GROUP BY h.customerid, f.extracted_at, f.customername, f.customerzip
