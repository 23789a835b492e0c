WITH first_load AS MATERIALIZED (
    SELECT revenue_source, tid, productid, revenue, 0 AS loaded_by, DATE '2024-12-21' AS stamp
    FROM earlier_facts
),
after_daily AS MATERIALIZED (
    FROM first_load
    UNION ALL
    SELECT revenue_source, tid, productid, revenue, 1, DATE '2024-12-26'
    FROM midway_facts ANTI JOIN first_load USING (revenue_source, tid, productid)
    WHERE coalesce(tdate > (SELECT max(stamp) FROM first_load), true)
),
after_second_daily AS MATERIALIZED (
    FROM after_daily
    UNION ALL
    SELECT revenue_source, tid, productid, revenue, 3, DATE '2024-12-31'
    FROM facts ANTI JOIN after_daily USING (revenue_source, tid, productid)
    WHERE coalesce(tdate > (SELECT max(stamp) - 1 FROM after_daily), true)
),
after_late AS (
    FROM after_second_daily
    UNION ALL
    SELECT revenue_source, tid, productid, revenue, 4, DATE '2024-12-31'
    FROM facts ANTI JOIN after_second_daily USING (revenue_source, tid, productid)
),
steps (step, command, published_by) AS (
    VALUES (1, 'daily', 1), (2, 'rewind', 1), (3, 'daily', 1), (4, 'late', 4)
)
SELECT step, command, max(stamp - (step >= 2 AND loaded_by < 2)::INTEGER) AS mark,
    count(*) FILTER (loaded_by = step) AS appended_rows,
    coalesce(sum(revenue) FILTER (loaded_by = step), 0)::DECIMAL(28, 2) AS appended_revenue,
    count(loaded_by) AS staged_rows,
    count(*) FILTER (loaded_by <= published_by) AS published_rows,
    coalesce(sum(revenue) FILTER (loaded_by <= published_by), 0)::DECIMAL(28, 2) AS published_revenue
FROM steps LEFT JOIN after_late ON loaded_by <= step
GROUP BY step, command
