SELECT 'category' AS dimension, categoryid AS member_id, categoryname AS member_name
FROM staged_products
UNION
SELECT 'region', regionid, regionname FROM stores
