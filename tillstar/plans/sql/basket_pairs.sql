WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY productid) AS own
    FROM (SELECT DISTINCT tid, productid FROM sold_lines)
)
SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS baskets,
    a.own AS baskets_a, b.own AS baskets_b, count(*) / a.own AS confidence,
    count(*)::DOUBLE * (SELECT count(DISTINCT tid) FROM members) / (a.own::DOUBLE * b.own) AS lift
FROM members a JOIN members b ON a.tid = b.tid AND a.productid < b.productid
GROUP BY a.productid, b.productid, a.own, b.own
HAVING count(*) >= 5
