SELECT lookup_date, calendar.* EXCLUDE (fulldate)
FROM (
    SELECT tdate AS lookup_date FROM headers WHERE tdate IS NOT NULL
    UNION SELECT DATE '2013-01-07'
)
LEFT JOIN calendar ON fulldate = lookup_date
