SELECT revenue_source, tid, productid, units, revenue, customerid, customerzip, storeid, regionname,
    producttype, productname, vendorname, categoryname, price, tdate, month_year
FROM facts
