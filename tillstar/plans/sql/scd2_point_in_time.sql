SELECT as_of, productid, producttype, productkey, productname, vendorid, categoryid,
    count(*) OVER w AS valid_rows
FROM (SELECT make_date(y, 12, 31) AS as_of FROM range(2013, 2023) AS years (y))
JOIN staged_products
    ON (valid_from IS NULL OR valid_from <= as_of) AND (valid_until IS NULL OR as_of <= valid_until)
WINDOW w AS (PARTITION BY as_of, productid, producttype)
QUALIFY productkey = max(productkey) OVER w
