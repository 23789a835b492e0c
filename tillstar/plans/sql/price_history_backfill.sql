SELECT productid, pricetype, valid_from, price, lag(price) OVER w AS previous_price,
    coalesce(lead(valid_from) OVER w - 1, DATE '2030-01-01') AS valid_until,
    if(lead(valid_from) OVER w IS NULL, 'C', 'N') AS status
FROM (
    SELECT * FROM price_days
    QUALIFY [price] IS DISTINCT FROM
        lag([price]) OVER (PARTITION BY productid, pricetype ORDER BY valid_from)
)
WINDOW w AS (PARTITION BY productid, pricetype ORDER BY valid_from)
