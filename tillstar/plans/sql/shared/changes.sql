-- What has changed since the last load, and how members have changed from day to day.
added_facts AS (
    SELECT * FROM facts ANTI JOIN earlier_facts USING (revenue_source, tid, productid)
),
refreshed_facts AS (
    SELECT *, false AS added, DATE '2024-12-21' AS load_date FROM earlier_facts
    UNION ALL
    SELECT *, true, DATE '2024-12-31' FROM added_facts
),
inherited_current AS (
    SELECT * FROM staged_products
    WHERE status = 'C'
    QUALIFY row_number() OVER (PARTITION BY productid, producttype ORDER BY productkey DESC) = 1
),
changed_products AS (
    SELECT p.* FROM products p
    LEFT JOIN inherited_current c USING (productid, producttype)
    WHERE [p.productname, p.vendorid, p.vendorname, p.categoryid, p.categoryname]
        IS DISTINCT FROM [c.productname, c.vendorid, c.vendorname, c.categoryid, c.categoryname]
),
merged_products AS (
    SELECT s.* EXCLUDE (productkey, valid_until, status, loaded, extracted_at),
        s.productkey AS staged_key,
        if(s.status = 'C' AND c.productid IS NOT NULL, DATE '2024-12-30', s.valid_until)
            AS valid_until,
        if(s.status = 'C' AND c.productid IS NOT NULL, 'N', s.status) AS status
    FROM staged_products s
    LEFT JOIN changed_products c ON c.productid = s.productid AND c.producttype = s.producttype
    UNION ALL BY NAME
    SELECT productid, producttype, productname, vendorid, vendorname, categoryid, categoryname,
        DATE '2024-12-31' AS valid_from, DATE '2030-01-01' AS valid_until, 'C' AS status
    FROM changed_products
),
new_product_prices AS (
    SELECT productid, producttype, pricetype, productname, vendorid, vendorname, categoryid,
        categoryname, price, DATE '2024-12-31' AS valid_from, DATE '2030-01-01' AS valid_until,
        'C' AS status
    FROM prices ANTI JOIN staged_products USING (productid, producttype)
),
-- Each day's last row. The first row of a member is also in force on all days before it.
customer_days AS (
    SELECT *, extracted_at::DATE AS valid_from,
        if(valid_from = min(valid_from) OVER (PARTITION BY customerid),
            DATE '0001-01-01', valid_from) AS in_force_from
    FROM customer_accounts
    QUALIFY row_number() OVER (PARTITION BY customerid, valid_from ORDER BY extracted_at DESC) = 1
),
product_days AS (
    SELECT *, extracted_at::DATE AS valid_from,
        if(valid_from = min(valid_from) OVER (PARTITION BY productid, producttype),
            DATE '0001-01-01', valid_from) AS in_force_from
    FROM catalogue_rows
    QUALIFY row_number()
        OVER (PARTITION BY productid, producttype, valid_from ORDER BY extracted_at DESC) = 1
),
price_days AS (
    SELECT productid, pricetype, price, valid_from, in_force_from
    FROM product_days JOIN price_rows USING (productid, producttype, extracted_at)
),
customer_versions AS (
    SELECT customerid, (row_number() OVER w)::INTEGER AS version, customername, customerzip,
        valid_from, coalesce(lead(valid_from) OVER w - 1, DATE '2030-01-01') AS valid_until,
        if(lead(valid_from) OVER w IS NULL, 'C', 'N') AS status
    FROM (
        SELECT * FROM customer_days
        QUALIFY [customername, customerzip] IS DISTINCT FROM
            lag([customername, customerzip]) OVER (PARTITION BY customerid ORDER BY valid_from)
    )
    WINDOW w AS (PARTITION BY customerid ORDER BY valid_from)
),
product_versions AS (
    SELECT productid, producttype, (row_number() OVER w)::INTEGER AS version, productname,
        vendorid, vendorname, categoryid, categoryname,
        valid_from, coalesce(lead(valid_from) OVER w - 1, DATE '2030-01-01') AS valid_until,
        if(lead(valid_from) OVER w IS NULL, 'C', 'N') AS status
    FROM (
        SELECT * FROM product_days
        JOIN product_vendors USING (vendorid)
        JOIN product_categories USING (categoryid)
        QUALIFY [productname, vendorid, categoryid] IS DISTINCT FROM
            lag([productname, vendorid, categoryid])
                OVER (PARTITION BY productid, producttype ORDER BY valid_from)
    )
    WINDOW w AS (PARTITION BY productid, producttype ORDER BY valid_from)
),
historic_facts AS (
    SELECT f.*,
        coalesce((f.units::DECIMAL(20, 0) * d.price)::DECIMAL(18, 2), f.revenue) AS historic_revenue
    FROM facts f
    ASOF JOIN price_days d
        ON d.productid = f.productid AND d.pricetype = f.pricetype AND f.tdate >= d.in_force_from
)
