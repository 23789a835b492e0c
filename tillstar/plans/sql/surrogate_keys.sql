SELECT productid, producttype, max(productkey) AS productkey, false AS is_new
FROM staged_products
GROUP BY productid, producttype
UNION ALL
SELECT productid, producttype,
    (SELECT coalesce(max(productkey), 0) FROM staged_products)
        + row_number() OVER (ORDER BY productid, producttype),
    true
FROM catalogue ANTI JOIN staged_products USING (productid, producttype)
