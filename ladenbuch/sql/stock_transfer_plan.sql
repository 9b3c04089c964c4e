, cover AS (
    SELECT s.Store_Code, s.Product_SKU, greatest(s.Stock_On_Hand, 0) AS stock,
           greatest(ceil((coalesce(sum(v.Quantity), 0)::DECIMAL(18, 2) * any_value(c.Lead_Time_Days))::DOUBLE / 28), 0)::BIGINT AS target
    FROM (SELECT * FROM inventory_levels QUALIFY row_number() OVER (
              PARTITION BY Store_Code, Product_SKU ORDER BY Snapshot_Date DESC, Recorded_At DESC, Snapshot_Id DESC) = 1) s
    JOIN (SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY Product_SKU ORDER BY Updated_At DESC) = 1) c
      ON c.Product_SKU = s.Product_SKU AND c.Lead_Time_Days IS NOT NULL
    LEFT JOIN silver v ON v.Store_Code = s.Store_Code AND v.Product_SKU = s.Product_SKU
         AND v."Date" <= s.Snapshot_Date AND v."Date" > s.Snapshot_Date - 28
    WHERE s.Stock_On_Hand IS NOT NULL GROUP BY ALL
),
needed AS (
    SELECT *, sum(n) OVER (PARTITION BY Product_SKU ORDER BY n DESC, Store_Code) AS upto
    FROM (SELECT Product_SKU, Store_Code, target - stock AS n FROM cover WHERE target > stock)
),
spare AS (
    SELECT *, sum(n) OVER (PARTITION BY Product_SKU ORDER BY n DESC, Store_Code) AS upto
    FROM (SELECT Product_SKU, Store_Code, stock - target AS n FROM cover WHERE stock > target)
)
SELECT a.Product_SKU, b.Store_Code AS From_Store, a.Store_Code AS To_Store,
       (least(a.upto, b.upto) - greatest(a.upto - a.n, b.upto - b.n))::BIGINT AS Units
FROM needed a JOIN spare b ON a.Product_SKU = b.Product_SKU AND a.upto - a.n < b.upto AND b.upto - b.n < a.upto
