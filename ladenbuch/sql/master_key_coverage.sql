SELECT 'customers' AS dimension, count(*) AS members,
       count(*) FILTER (WHERE Customer_Ref IS NULL OR Customer_Ref NOT IN (
           SELECT Customer_Ref FROM crm_customers WHERE Customer_Ref IS NOT NULL)) AS missing_from_master
FROM dim_customers
UNION ALL
SELECT 'products', count(*),
       count(*) FILTER (WHERE Product_SKU IS NULL OR Product_SKU NOT IN (
           SELECT Product_SKU FROM product_catalog WHERE Product_SKU IS NOT NULL))
FROM dim_products
UNION ALL
SELECT 'logistics', count(*),
       count(*) FILTER (WHERE Shipping_ID IS NULL OR Shipping_ID NOT IN (
           SELECT Shipping_ID FROM logistics_transport WHERE Shipping_ID IS NOT NULL))
FROM dim_logistics
