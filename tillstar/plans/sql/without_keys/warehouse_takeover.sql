WITH states AS (
    SELECT * FROM repaired_products r
    WHERE NOT EXISTS (
        FROM product_versions v
        WHERE (v.productid, v.producttype) = (r.productid, r.producttype)
            AND v.valid_from <= r.valid_from
    )
    UNION ALL BY NAME
    SELECT * FROM product_versions
),
versions AS (
    SELECT *, lead(valid_from) OVER w AS successor,
        if(row_number() OVER w = 1, DATE '0001-01-01', valid_from) AS in_force_from
    FROM (
        SELECT *, [productname, vendorid, vendorname, categoryid, categoryname] AS attributes
        FROM states
        QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY productid, producttype ORDER BY valid_from)
    )
    WINDOW w AS (PARTITION BY productid, producttype ORDER BY valid_from)
),
all_lines AS (
    SELECT productid, producttype, coalesce(tdate, DATE '0001-01-01') AS day, revenue,
        true AS inherited
    FROM inherited_lines
    WHERE productid IS NOT NULL
    UNION ALL
    SELECT productid, producttype, tdate, revenue, false
    FROM facts ANTI JOIN inherited_lines USING (revenue_source, tid, productid)
)
SELECT v.productid, v.producttype, v.valid_from,
    coalesce(successor - 1, DATE '2030-01-01') AS valid_until,
    if(successor IS NULL, 'C', 'N') AS status, v.productkey AS staged_key,
    productname, vendorid, categoryid,
    count(*) FILTER (inherited) AS inherited_facts, count(*) FILTER (NOT inherited) AS new_facts,
    coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM versions v
LEFT JOIN all_lines l ON l.productid = v.productid AND l.producttype = v.producttype
    AND day >= in_force_from AND day < coalesce(successor, DATE 'infinity')
GROUP BY ALL
