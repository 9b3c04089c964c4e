, lines AS (
    SELECT DISTINCT Shipping_ID, Product_SKU FROM silver WHERE Shipping_ID IS NOT NULL AND Product_SKU IS NOT NULL
),
single AS (SELECT Product_SKU, count(*) AS n FROM lines GROUP BY 1)
SELECT p.*, a.n AS Orders_A, b.n AS Orders_B,
       Orders_Together::DOUBLE * (SELECT count(DISTINCT Shipping_ID) FROM lines) / (a.n::DOUBLE * b.n) AS Lift
FROM (
    SELECT x.Product_SKU AS SKU_A, y.Product_SKU AS SKU_B, count(*) AS Orders_Together
    FROM lines x JOIN lines y ON x.Shipping_ID = y.Shipping_ID AND x.Product_SKU < y.Product_SKU GROUP BY 1, 2
) p JOIN single a ON a.Product_SKU = SKU_A JOIN single b ON b.Product_SKU = SKU_B
