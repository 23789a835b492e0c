-- The inherited product history after its repair, and the inherited facts without their copies.
repaired_keys AS (
    WITH dated AS (
        SELECT productkey, productid, producttype, coalesce(valid_from, DATE '2013-01-01') AS begins,
            [productname, vendorid, vendorname, categoryid, categoryname] AS attributes
        FROM staged_products
    ),
    winners AS (
        SELECT * FROM dated
        QUALIFY productkey = max(productkey) OVER (PARTITION BY productid, producttype, begins)
    ),
    survivors AS (
        SELECT *, lead(begins) OVER (PARTITION BY productid, producttype ORDER BY begins) AS successor
        FROM (
            SELECT * FROM winners
            QUALIFY attributes IS DISTINCT FROM
                lag(attributes) OVER (PARTITION BY productid, producttype ORDER BY begins)
        )
    )
    SELECT d.productkey, d.productid, d.producttype, s.productkey AS surviving_key,
        s.begins AS valid_from, coalesce(s.successor - 1, DATE '2030-01-01') AS valid_until,
        if(s.successor IS NULL, 'C', 'N') AS status
    FROM dated d
    ASOF JOIN survivors s
        ON s.productid = d.productid AND s.producttype = d.producttype AND d.begins >= s.begins
),
repaired_products AS (
    SELECT r.* EXCLUDE (surviving_key), productname, vendorid, vendorname, categoryid, categoryname
    FROM repaired_keys r JOIN staged_products s ON s.productkey = r.productkey
    WHERE r.productkey = r.surviving_key
),
inherited_lines AS (
    SELECT f.*, p.productid, p.producttype, count(*) OVER line - 1 AS removed_rows,
        (sum(f.revenue) OVER line - f.revenue)::DECIMAL(28, 2) AS removed_revenue
    FROM staged_facts f LEFT JOIN staged_products p ON p.productkey = f.productkey
    WINDOW line AS (PARTITION BY revenue_source, tid, productid, if(productid IS NULL, factkey, 0))
    QUALIFY 1 = row_number() OVER (line ORDER BY
        producttype != if(revenue_source = 'Sales', 'Sales', 'Rental'),
        tdate IS NULL OR coalesce(tdate < valid_from OR tdate > valid_until, false),
        factkey)
)
