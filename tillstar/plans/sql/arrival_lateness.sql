SELECT feed, storeid,
    CASE
        WHEN delay < 0 THEN 'future' WHEN delay = 0 THEN 'same_day' WHEN delay = 1 THEN 'next_day'
        WHEN delay <= 7 THEN 'week' WHEN delay <= 31 THEN 'month' WHEN delay <= 365 THEN 'year'
        ELSE 'older'
    END AS bucket,
    count(*) AS line_count, count(DISTINCT tid) AS transactions, max(delay)::INTEGER AS max_delay
FROM (
    SELECT producttype AS feed, storeid, tid,
        greatest(l.extracted_at, h.extracted_at)::DATE - tdate AS delay
    FROM lines l JOIN headers h USING (producttype, tid)
    WHERE tdate IS NOT NULL
)
GROUP BY ALL
