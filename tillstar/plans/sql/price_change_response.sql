WITH periods AS (
    SELECT productid, pricetype, valid_from, price,
        least(lead(valid_from) OVER w - 1, DATE '2024-12-31') AS last_day
    FROM (
        SELECT * FROM price_days
        QUALIFY [price] IS DISTINCT FROM
            lag([price]) OVER (PARTITION BY productid, pricetype ORDER BY valid_from)
    )
    WINDOW w AS (PARTITION BY productid, pricetype ORDER BY valid_from)
),
demand AS (
    SELECT p.productid, p.pricetype, valid_from, p.price,
        (last_day - valid_from + 1)::INTEGER AS days_in_force,
        coalesce(sum(f.units), 0)::BIGINT AS units
    FROM periods p
    LEFT JOIN facts f ON f.productid = p.productid AND f.pricetype = p.pricetype
        AND f.tdate BETWEEN valid_from AND last_day
    WHERE valid_from <= last_day
    GROUP BY ALL
),
compared AS (
    SELECT *, units / days_in_force AS q, lag(q) OVER w AS q0, lag(price) OVER w AS p0
    FROM demand
    WINDOW w AS (PARTITION BY productid, pricetype ORDER BY valid_from)
)
SELECT productid, pricetype, valid_from, price, days_in_force, units, q AS units_per_day,
    CASE WHEN price > 0 AND p0 > 0 AND q >= 0 AND q0 >= 0 AND q + q0 > 0
        THEN (q - q0) / (q + q0) / ((price - p0)::DOUBLE / (price + p0)::DOUBLE)
    END AS elasticity
FROM compared
