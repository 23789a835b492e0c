WITH usable AS (
    SELECT productkey, max(valid_until) OVER (
        PARTITION BY productid, producttype ORDER BY valid_from, productkey
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM staged_products
    WHERE valid_until >= valid_from
)
SELECT productid, producttype, count(*) FILTER (status = 'C') AS current_rows,
    count(*) FILTER (u.productkey IS NULL) AS bad_intervals,
    count(*) FILTER (valid_from <= reach) AS overlap_rows,
    count(*) FILTER (valid_from > reach + 1) AS gap_rows
FROM staged_products s
LEFT JOIN usable u ON u.productkey = s.productkey
GROUP BY productid, producttype
HAVING current_rows <> 1 OR bad_intervals > 0 OR overlap_rows > 0 OR gap_rows > 0
