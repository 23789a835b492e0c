WITH marks AS (
    SELECT storeid, revenue_source, max(arrived_at) AS last_load_ts, max(arrived_at)::DATE AS mark
    FROM facts GROUP BY ALL
)
SELECT storeid, revenue_source, count(*) AS fact_rows, last_load_ts, mark,
    ((SELECT max(mark) FROM marks) - mark)::INTEGER AS days_behind,
    count(*) FILTER (tdate > mark) AS dated_after_mark
FROM facts JOIN marks USING (storeid, revenue_source)
GROUP BY storeid, revenue_source, last_load_ts, mark
