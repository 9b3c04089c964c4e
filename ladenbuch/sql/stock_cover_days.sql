SELECT * FROM (
    WITH snaps AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Store_Code, Product_SKU
                                                    ORDER BY Snapshot_Date DESC, Recorded_At DESC, Snapshot_Id DESC) AS k
                       FROM inventory_levels) WHERE k = 1
    ),
    current_catalog AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Product_SKU ORDER BY Updated_At DESC) AS k
                       FROM product_catalog) WHERE k = 1
    ),
    units AS (
        SELECT s.Store_Code, s.Product_SKU, coalesce(sum(v.Quantity), 0.0) / 28.0 AS Avg_Daily_Units
        FROM snaps s LEFT JOIN silver v
          ON v.Store_Code = s.Store_Code AND v.Product_SKU = s.Product_SKU
         AND v."Date" <= s.Snapshot_Date AND v."Date" > s.Snapshot_Date - 28
        GROUP BY 1, 2
    )
    SELECT s.Store_Code, s.Product_SKU, s.Snapshot_Date, s.Stock_On_Hand, u.Avg_Daily_Units,
           CASE WHEN u.Avg_Daily_Units <> 0 THEN s.Stock_On_Hand / u.Avg_Daily_Units END AS Days_Of_Cover,
           c.Lead_Time_Days,
           coalesce(CASE WHEN u.Avg_Daily_Units <> 0 THEN s.Stock_On_Hand / u.Avg_Daily_Units END < c.Lead_Time_Days,
                    false) AS At_Risk
    FROM snaps s JOIN units u ON u.Store_Code = s.Store_Code AND u.Product_SKU = s.Product_SKU
    LEFT JOIN current_catalog c ON c.Product_SKU = s.Product_SKU
)
