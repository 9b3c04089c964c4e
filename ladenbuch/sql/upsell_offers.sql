, value AS (
    SELECT Customer_Ref, coalesce(sum(Revenue_EUR::DECIMAL(38, 2)), 0)::DOUBLE AS clv FROM silver GROUP BY 1
),
chosen AS (SELECT Customer_Ref FROM value WHERE clv < (SELECT quantile_cont(clv, 0.5) FROM value) AND Customer_Ref IS NOT NULL),
lines AS (SELECT DISTINCT Shipping_ID, Product_SKU FROM silver WHERE Shipping_ID IS NOT NULL AND Product_SKU IS NOT NULL),
single AS (SELECT Product_SKU, count(*) AS n FROM lines GROUP BY 1),
shares AS (
    SELECT x.Product_SKU AS owned, y.Product_SKU AS offered, count(*)::DOUBLE / any_value(n) AS share
    FROM lines x JOIN lines y ON x.Shipping_ID = y.Shipping_ID AND x.Product_SKU <> y.Product_SKU
    JOIN single ON single.Product_SKU = x.Product_SKU GROUP BY 1, 2
),
own AS (SELECT DISTINCT Customer_Ref, Product_SKU FROM silver JOIN chosen USING (Customer_Ref) WHERE Product_SKU IS NOT NULL),
scores AS (
    SELECT Customer_Ref, offered AS Product_SKU, round(sum(share), 9) AS Score
    FROM own JOIN shares ON owned = own.Product_SKU
    WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.Customer_Ref = own.Customer_Ref AND o.Product_SKU = offered)
    GROUP BY 1, 2
)
SELECT Customer_Ref, row_number() OVER (PARTITION BY Customer_Ref ORDER BY Score DESC, Product_SKU) AS Offer_Rank, Product_SKU, Score
FROM scores WHERE Score > 0 QUALIFY Offer_Rank <= 5
