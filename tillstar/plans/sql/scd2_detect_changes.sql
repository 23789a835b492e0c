SELECT p.productid, p.producttype,
    CASE
        WHEN c.productkey IS NOT NULL THEN 'changed'
        WHEN EXISTS (
            FROM staged_products s WHERE s.productid = p.productid AND s.producttype = p.producttype
        ) THEN 'reopened'
        ELSE 'new'
    END AS change_type,
    c.productkey AS current_key,
    CASE WHEN c.productkey IS NOT NULL THEN concat_ws(',',
        CASE WHEN p.productname IS DISTINCT FROM c.productname THEN 'productname' END,
        CASE WHEN p.vendorid IS DISTINCT FROM c.vendorid THEN 'vendorid' END,
        CASE WHEN p.vendorname IS DISTINCT FROM c.vendorname THEN 'vendorname' END,
        CASE WHEN p.categoryid IS DISTINCT FROM c.categoryid THEN 'categoryid' END,
        CASE WHEN p.categoryname IS DISTINCT FROM c.categoryname THEN 'categoryname' END
    ) END AS changed_columns
FROM changed_products p
LEFT JOIN inherited_current c ON c.productid = p.productid AND c.producttype = p.producttype
