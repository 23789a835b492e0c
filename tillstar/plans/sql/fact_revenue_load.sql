SELECT revenue_source, tid, productid, customerid, storeid, tdate, calendarkey, measure_unit,
    units, revenue
FROM facts
