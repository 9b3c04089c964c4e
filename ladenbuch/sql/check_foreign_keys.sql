SELECT 'Date_Key' AS column_name, 'dim_date' AS dimension,
       count(*) FILTER (WHERE f.Date_Key IS NOT NULL AND f.Date_Key NOT IN (SELECT Date_Key FROM dim_date WHERE Date_Key IS NOT NULL)) AS orphans,
       count(*) FILTER (WHERE f.Date_Key IS NULL) AS null_keys
FROM fact f
UNION ALL SELECT 'Customer_Key' AS column_name, 'dim_customers' AS dimension,
       count(*) FILTER (WHERE f.Customer_Key IS NOT NULL AND f.Customer_Key NOT IN (SELECT Customer_Key FROM dim_customers WHERE Customer_Key IS NOT NULL)) AS orphans,
       count(*) FILTER (WHERE f.Customer_Key IS NULL) AS null_keys
FROM fact f
UNION ALL SELECT 'Product_Key' AS column_name, 'dim_products' AS dimension,
       count(*) FILTER (WHERE f.Product_Key IS NOT NULL AND f.Product_Key NOT IN (SELECT Product_Key FROM dim_products WHERE Product_Key IS NOT NULL)) AS orphans,
       count(*) FILTER (WHERE f.Product_Key IS NULL) AS null_keys
FROM fact f
UNION ALL SELECT 'Store_Key' AS column_name, 'dim_stores' AS dimension,
       count(*) FILTER (WHERE f.Store_Key IS NOT NULL AND f.Store_Key NOT IN (SELECT Store_Key FROM dim_stores WHERE Store_Key IS NOT NULL)) AS orphans,
       count(*) FILTER (WHERE f.Store_Key IS NULL) AS null_keys
FROM fact f
UNION ALL SELECT 'Logistics_Key' AS column_name, 'dim_logistics' AS dimension,
       count(*) FILTER (WHERE f.Logistics_Key IS NOT NULL AND f.Logistics_Key NOT IN (SELECT Logistics_Key FROM dim_logistics WHERE Logistics_Key IS NOT NULL)) AS orphans,
       count(*) FILTER (WHERE f.Logistics_Key IS NULL) AS null_keys
FROM fact f
