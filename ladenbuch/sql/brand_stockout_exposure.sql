, current AS (
    SELECT Product_SKU, Brand, Category FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY Product_SKU ORDER BY Updated_At DESC, Brand NULLS LAST, Category NULLS LAST) = 1
),
spikes AS (SELECT Product_Key, max(CASE WHEN MA_30d <> 0 THEN MA_7d / MA_30d END) AS ratio FROM inventory GROUP BY 1),
sold AS (SELECT Product_Key, sum(CAST(Revenue_EUR AS DECIMAL(38,2))) AS revenue FROM fact GROUP BY 1)
SELECT Brand, Category, count(*) AS Products,
       count(*) FILTER (WHERE ratio > 2) AS Critical_Products,
       count(*) FILTER (WHERE ratio > 1.3::DOUBLE AND ratio <= 2) AS High_Products,
       coalesce(sum(revenue), 0)::DOUBLE AS Revenue_EUR,
       coalesce(sum(revenue) FILTER (WHERE ratio > 1.3::DOUBLE), 0)::DOUBLE AS At_Risk_Revenue_EUR,
       100.0::DOUBLE * coalesce(sum(revenue) FILTER (WHERE ratio > 1.3::DOUBLE), 0)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS At_Risk_Share_Pct
FROM dim_products LEFT JOIN current USING (Product_SKU) LEFT JOIN spikes USING (Product_Key) LEFT JOIN sold USING (Product_Key)
GROUP BY 1, 2
