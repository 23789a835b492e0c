SELECT productkey, productid, producttype, valid_from,
    coalesce(successor - 1, valid_until) AS valid_until,
    if(successor IS NULL, status, 'N') AS status, successor IS NOT NULL AS expired
FROM (
    SELECT w.*, (
        SELECT min(s.valid_from) FROM staged_products s
        WHERE s.productid = w.productid AND s.producttype = w.producttype
            AND s.valid_from > w.valid_from AND w.status = 'C'
    ) AS successor
    FROM staged_products w
    WHERE w.loaded
)
