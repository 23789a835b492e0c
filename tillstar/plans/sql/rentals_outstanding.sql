SELECT storeid, fulldate, count(*) AS lines_out,
    count(*) FILTER (calendarkey = starts) AS lines_started,
    count(*) FILTER (calendarkey = ends) AS lines_due
FROM (
    SELECT storeid, tdate - DATE '2012-12-31' AS starts,
        starts + units::BIGINT * if(rentaltype = 'W', 7, 1) - 1 AS ends
    FROM lines JOIN headers USING (producttype, tid) JOIN retail_stores USING (storeid)
    WHERE rentaltype IN ('D', 'W') AND units > 0
)
JOIN calendar ON calendarkey BETWEEN starts AND ends
GROUP BY storeid, fulldate
