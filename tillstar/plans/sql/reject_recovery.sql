SELECT coalesce(e.feed, n.feed) AS feed, e.reason AS earlier_reason, n.reason AS present_reason,
    count(*) AS line_count
FROM earlier_rejects e
FULL JOIN rejects n ON n.feed = e.feed AND n.tid = e.tid AND n.productid = e.productid
    AND n.rentaltype IS NOT DISTINCT FROM e.rentaltype
GROUP BY ALL
