-- Members, prices, facts and rejected lines according to the rows extracted before a cutoff.
${era}customers AS (
    SELECT * FROM customer_accounts
    WHERE extracted_at < TIMESTAMP '$cutoff'
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY extracted_at DESC) = 1
),
${era}catalogue AS (
    SELECT * FROM catalogue_rows
    WHERE extracted_at < TIMESTAMP '$cutoff'
    QUALIFY row_number() OVER (PARTITION BY productid, producttype ORDER BY extracted_at DESC) = 1
),
${era}products AS (
    SELECT * FROM ${era}catalogue
    JOIN product_vendors USING (vendorid)
    JOIN product_categories USING (categoryid)
),
${era}prices AS (
    SELECT * FROM ${era}products JOIN price_rows USING (productid, producttype, extracted_at)
),
${era}facts AS (
    SELECT k.revenue_source, l.tid, l.productid, h.customerid, h.storeid, h.tdate, d.calendarkey,
        d.month_year, d.calendar_year, k.measure_unit, l.units, l.producttype, k.pricetype, p.price,
        (l.units::DECIMAL(20, 0) * p.price)::DECIMAL(18, 2) AS revenue,
        p.productname, p.vendorid, p.vendorname, p.categoryid, p.categoryname,
        c.customerzip, s.storezip, s.regionid, s.regionname,
        left(c.customerzip, 2) = left(s.storezip, 2) AS is_local,
        greatest(l.extracted_at, h.extracted_at) AS arrived_at
    FROM lines l
    JOIN kinds k ON k.producttype = l.producttype AND k.rentaltype IS NOT DISTINCT FROM l.rentaltype
    JOIN headers h ON h.producttype = l.producttype AND h.tid = l.tid
    JOIN ${era}prices p ON p.productid = l.productid AND p.pricetype = k.pricetype
    JOIN ${era}customers c ON c.customerid = h.customerid
    JOIN stores s ON s.storeid = h.storeid
    JOIN calendar d ON d.fulldate = h.tdate
    WHERE l.units IS NOT NULL AND p.price IS NOT NULL
        AND l.extracted_at < TIMESTAMP '$cutoff' AND h.extracted_at < TIMESTAMP '$cutoff'
        AND (l.producttype = 'Sales' OR arrived_at < TIMESTAMP '$rentals')
),
${era}rejects AS (
    SELECT l.producttype AS feed, l.tid, l.productid, l.rentaltype, l.units,
        CASE
            WHEN l.rentaltype NOT IN ('D', 'W') THEN 'rental_type'
            WHEN h.tid IS NULL THEN 'header'
            WHEN p.productid IS NULL THEN 'product'
            WHEN c.customerid IS NULL THEN 'customer'
            WHEN s.storeid IS NULL THEN 'store'
            WHEN d.fulldate IS NULL THEN 'date'
            WHEN l.units IS NULL OR CASE l.rentaltype
                WHEN 'D' THEN p.productpricedaily WHEN 'W' THEN p.productpriceweekly
                ELSE p.productprice
            END IS NULL THEN 'revenue'
        END AS reason
    FROM lines l
    LEFT JOIN headers h
        ON h.producttype = l.producttype AND h.tid = l.tid AND h.extracted_at < TIMESTAMP '$cutoff'
    LEFT JOIN ${era}products p ON p.producttype = l.producttype AND p.productid = l.productid
    LEFT JOIN ${era}customers c ON c.customerid = h.customerid
    LEFT JOIN stores s ON s.storeid = h.storeid
    LEFT JOIN calendar d ON d.fulldate = h.tdate
    WHERE reason IS NOT NULL AND l.extracted_at < TIMESTAMP '$cutoff'
)
