SELECT table_name, n AS staged_rows, n AS published_rows,
    if(holds_revenue, (SELECT coalesce(sum(revenue), 0) FROM facts), NULL)::DECIMAL(28, 2)
        AS revenue
FROM (
    SELECT 'dim_calendar' AS table_name, count(*) AS n, false AS holds_revenue FROM calendar
    UNION ALL SELECT 'dim_customer', count(*), false FROM customers
    UNION ALL SELECT 'dim_store', count(*), false FROM stores
    UNION ALL SELECT 'dim_product', count(*), false FROM products
    UNION ALL SELECT 'dim_product_price', count(*), false FROM prices
    UNION ALL SELECT 'fact_revenue_load', count(*), true FROM facts
    UNION ALL SELECT 'category_aggregate',
        count(DISTINCT (tdate, customerid, storeid, categoryid, revenue_source)), true FROM facts
    UNION ALL SELECT 'category_region_aggregate',
        count(DISTINCT (tdate, customerid, regionid, categoryid, revenue_source)), true FROM facts
    UNION ALL SELECT 'store_daily_snapshot', count(DISTINCT (storeid, tdate)), true FROM facts
    UNION ALL SELECT 'store_snapshot_enriched', count(DISTINCT (storeid, tdate)), true FROM facts
    UNION ALL SELECT 'store_snapshot_local_footwear', count(DISTINCT (storeid, tdate)), false
        FROM facts WHERE is_local OR categoryname = 'Footwear'
)
