-- Every night is tried for every missing line, and the first that works is kept.
WITH nights AS (
    SELECT fulldate AS run_date,
        if(fulldate = DATE '2024-12-31', TIMESTAMP 'infinity', fulldate + INTERVAL 1 DAY) AS cutoff
    FROM calendar
    WHERE fulldate BETWEEN DATE '2024-12-22' AND DATE '2024-12-31'
),
nightly_prices AS (
    SELECT run_date, cutoff, productid, pricetype, price
    FROM (
        SELECT * FROM nights JOIN catalogue_rows ON extracted_at < cutoff
        QUALIFY row_number()
            OVER (PARTITION BY run_date, productid, producttype ORDER BY extracted_at DESC) = 1
    )
    JOIN product_vendors USING (vendorid)
    JOIN product_categories USING (categoryid)
    JOIN price_rows USING (productid, producttype, extracted_at)
),
missing AS (
    SELECT * FROM (
        SELECT l.*, k.revenue_source, k.pricetype FROM lines l
        JOIN kinds k
            ON k.producttype = l.producttype AND k.rentaltype IS NOT DISTINCT FROM l.rentaltype
    )
    ANTI JOIN earlier_facts USING (revenue_source, tid, productid)
),
loaded AS (
    SELECT p.run_date, l.revenue_source, h.tdate, l.units::DECIMAL(20, 0) * p.price AS revenue
    FROM missing l
    JOIN headers h ON h.producttype = l.producttype AND h.tid = l.tid
    JOIN nightly_prices p ON p.productid = l.productid AND p.pricetype = l.pricetype
    JOIN customer_accounts c ON c.customerid = h.customerid
    JOIN stores s ON s.storeid = h.storeid
    JOIN calendar d ON d.fulldate = h.tdate
    WHERE greatest(l.extracted_at, h.extracted_at, c.extracted_at) < p.cutoff
        AND revenue IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY l.revenue_source, l.tid, l.productid ORDER BY p.run_date) = 1
)
SELECT run_date, revenue_source, count(*) FILTER (tdate >= run_date) AS new_rows,
    count(*) FILTER (tdate < run_date) AS late_rows, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM loaded
GROUP BY run_date, revenue_source
