SELECT productid, producttype, count(*) AS versions,
    count(*) FILTER (status = 'C') AS current_versions
FROM staged_products
GROUP BY ALL
HAVING count(*) > 1
