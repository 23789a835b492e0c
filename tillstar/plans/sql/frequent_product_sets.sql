WITH RECURSIVE members AS (
    SELECT * FROM (
        SELECT DISTINCT tid, productid,
            (SELECT greatest(5, count(DISTINCT tid) / 1000) FROM sold_lines) AS needed
        FROM sold_lines
    )
    QUALIFY count(*) OVER (PARTITION BY productid) >= needed
),
held (tid, items) AS (
    SELECT tid, [productid] FROM members
    UNION ALL
    SELECT h.tid, list_append(h.items, m.productid)
    FROM held h JOIN members m ON m.tid = h.tid AND m.productid > h.items[-1]
    QUALIFY count(*) OVER (PARTITION BY h.items, m.productid) >= m.needed
)
SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size, count(*) AS baskets
FROM held
GROUP BY items
