SELECT 'dim_date' AS table_name, 'Date_Key' AS column_name,
       (SELECT count(*) FROM (SELECT "Date_Key" FROM dim_date WHERE "Date_Key" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_date' AS table_name, 'Date' AS column_name,
       (SELECT count(*) FROM (SELECT "Date" FROM dim_date WHERE "Date" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_customers' AS table_name, 'Customer_Key' AS column_name,
       (SELECT count(*) FROM (SELECT "Customer_Key" FROM dim_customers WHERE "Customer_Key" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_customers' AS table_name, 'Customer_Ref' AS column_name,
       (SELECT count(*) FROM (SELECT "Customer_Ref" FROM dim_customers WHERE "Customer_Ref" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_products' AS table_name, 'Product_Key' AS column_name,
       (SELECT count(*) FROM (SELECT "Product_Key" FROM dim_products WHERE "Product_Key" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_products' AS table_name, 'Product_SKU' AS column_name,
       (SELECT count(*) FROM (SELECT "Product_SKU" FROM dim_products WHERE "Product_SKU" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_stores' AS table_name, 'Store_Key' AS column_name,
       (SELECT count(*) FROM (SELECT "Store_Key" FROM dim_stores WHERE "Store_Key" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_stores' AS table_name, 'Store_Code' AS column_name,
       (SELECT count(*) FROM (SELECT "Store_Code" FROM dim_stores WHERE "Store_Code" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_logistics' AS table_name, 'Logistics_Key' AS column_name,
       (SELECT count(*) FROM (SELECT "Logistics_Key" FROM dim_logistics WHERE "Logistics_Key" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_logistics' AS table_name, 'Shipping_ID' AS column_name,
       (SELECT count(*) FROM (SELECT "Shipping_ID" FROM dim_logistics WHERE "Shipping_ID" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'fact_sales' AS table_name, 'Transaction_ID' AS column_name,
       (SELECT count(*) FROM (SELECT "Transaction_ID" FROM fact WHERE "Transaction_ID" IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
