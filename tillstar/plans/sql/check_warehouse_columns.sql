-- Surrogate keys are never null or oversize, so any constant can stand for them.
WITH published (table_name, content) AS (
    SELECT 'dim_calendar', to_json(t) FROM calendar t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM (SELECT *, 1 AS customerkey FROM customers) t
    UNION ALL SELECT 'dim_store', to_json(t) FROM (SELECT *, 1 AS storekey FROM stores) t
    UNION ALL SELECT 'dim_product', to_json(t) FROM (SELECT *, 1 AS productkey FROM products) t
    UNION ALL SELECT 'dim_product_price', to_json(t) FROM (SELECT *, 1 AS productkey FROM prices) t
    UNION ALL SELECT 'fact_revenue_load', to_json(t) FROM (
        SELECT 1 AS customerkey, 1 AS storekey, 1 AS productkey, calendarkey, tid, revenue_source,
            units, revenue
        FROM facts
    ) t
),
declared (table_name, widths) AS (
    VALUES ('dim_calendar', MAP {'calendarkey': NULL, 'fulldate': NULL, 'month_year': 10}),
        ('dim_customer',
            MAP {'customerkey': NULL, 'customerid': 7, 'customername': 15, 'customerzip': 5}),
        ('dim_store',
            MAP {'storekey': NULL, 'storeid': 3, 'storezip': 5, 'regionid': 3, 'regionname': 15}),
        ('dim_product', MAP {'productkey': NULL, 'productid': 3, 'productname': 25, 'vendorid': 3,
            'vendorname': 25, 'categoryid': 2, 'categoryname': 25, 'producttype': 15}),
        ('dim_product_price', MAP {'productkey': NULL, 'price': NULL, 'pricetype': 20}),
        ('fact_revenue_load', MAP {'customerkey': NULL, 'storekey': NULL, 'productkey': NULL,
            'calendarkey': NULL, 'tid': 8, 'revenue_source': 50, 'units': NULL, 'revenue': NULL})
),
cells AS (
    SELECT table_name, column_name, number, content ->> column_name AS value,
        if(width IS NULL, NULL, length(value)::INTEGER) AS size,
        if(column_name = 'revenue', abs(TRY_CAST(value AS DOUBLE)) > 9999999.995, size > width)
            AS oversize
    FROM (
        SELECT table_name, unnest(map_keys(widths)) AS column_name, unnest(map_values(widths)) AS width
        FROM declared
    )
    LEFT JOIN (SELECT *, row_number() OVER () AS number FROM published) USING (table_name)
),
refused AS (
    SELECT table_name, count(DISTINCT number) FILTER (value IS NULL OR oversize) AS refused_rows
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, count(number) AS row_count,
    count(number) - count(value) AS null_count, count(*) FILTER (oversize) AS oversize_count,
    max(size) AS max_length, refused_rows
FROM cells JOIN refused USING (table_name)
GROUP BY ALL
