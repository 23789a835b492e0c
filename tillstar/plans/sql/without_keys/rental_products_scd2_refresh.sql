SELECT productid, staged_key, productname, vendorid, vendorname, categoryid, categoryname,
    valid_from, valid_until, status
FROM merged_products
WHERE producttype = 'Rental'
