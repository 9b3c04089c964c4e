SELECT * FROM (
    WITH tiers AS (
        SELECT Product_Key, max(CASE WHEN MA_30d <> 0 THEN MA_7d / MA_30d END) > 2 AS critical FROM inventory GROUP BY 1
    ),
    current_catalog AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Product_SKU ORDER BY Updated_At DESC) AS k
                       FROM product_catalog) WHERE k = 1
    )
    SELECT i.Product_Key, i.Date_Key, p.Product_SKU, i.MA_30d, c.Reorder_Qty,
           CASE WHEN t.critical THEN 1.5 ELSE 1.2 END::DOUBLE AS Safety_Factor,
           CASE WHEN c.Reorder_Qty IS NULL THEN i.MA_30d * (CASE WHEN t.critical THEN 1.5 ELSE 1.2 END)::DOUBLE
                ELSE least(c.Reorder_Qty::DOUBLE, i.MA_30d * (CASE WHEN t.critical THEN 1.5 ELSE 1.2 END)::DOUBLE) END AS Order_Qty
    FROM inventory i
    JOIN tiers t ON t.Product_Key = i.Product_Key
    JOIN dim_products p ON p.Product_Key = i.Product_Key
    LEFT JOIN current_catalog c ON c.Product_SKU = p.Product_SKU
    WHERE i.MA_7d > i.MA_30d * 1.3::DOUBLE
)
