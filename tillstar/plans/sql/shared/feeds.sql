-- The feeds without their repeats, with sales and rentals brought to one shape.
headers AS (
    SELECT DISTINCT 'Sales' AS producttype, * FROM sale_transactions
    UNION ALL BY NAME
    SELECT DISTINCT 'Rental' AS producttype, * FROM rental_transactions
),
lines AS (
    SELECT DISTINCT 'Sales' AS producttype, tid, productid, NULL::VARCHAR AS rentaltype,
        noofitems AS units, extracted_at
    FROM sold_lines
    UNION ALL
    SELECT DISTINCT 'Rental', tid, productid, rentaltype, duration, extracted_at FROM rented_lines
),
catalogue_rows AS (
    SELECT DISTINCT 'Sales' AS producttype, * FROM sale_products
    UNION ALL BY NAME
    SELECT DISTINCT 'Rental' AS producttype, * FROM rental_products
),
price_rows AS (
    SELECT DISTINCT productid, 'Sales' AS producttype, extracted_at,
        'Unit Sales Price' AS pricetype, productprice AS price
    FROM sale_products
    UNION ALL
    SELECT DISTINCT productid, 'Rental', extracted_at, 'Daily Rental Price', productpricedaily
    FROM rental_products
    UNION ALL
    SELECT DISTINCT productid, 'Rental', extracted_at, 'Weekly Rental Price', productpriceweekly
    FROM rental_products
),
kinds (producttype, rentaltype, revenue_source, measure_unit, pricetype) AS (
    VALUES ('Sales', NULL, 'Sales', 'NoofUnitSold', 'Unit Sales Price'),
        ('Rental', 'D', 'Daily Rental', 'Duration In Days', 'Daily Rental Price'),
        ('Rental', 'W', 'Weekly Rental', 'Duration In Weeks', 'Weekly Rental Price')
),
stores AS (
    SELECT * FROM retail_stores JOIN store_regions USING (regionid)
),
calendar AS (
    SELECT n AS calendarkey, DATE '2012-12-31' + n::INTEGER AS fulldate,
        month(fulldate)::INTEGER AS calendar_month, year(fulldate)::INTEGER AS calendar_year,
        strftime(fulldate, '%Y%m') AS month_year
    FROM range(1, 6001) AS days (n)
)
