SELECT (row_number() OVER (ORDER BY r.Revenue_EUR DESC, r.Product_Key))::INT AS Priority_Rank,
       r.Product_Key, p.Product_SKU, r.Revenue_EUR
FROM (SELECT Product_Key, coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Revenue_EUR
      FROM fact GROUP BY 1) r
JOIN dim_products p ON p.Product_Key = r.Product_Key
WHERE r.Product_Key IN (SELECT Product_Key FROM inventory WHERE MA_7d > MA_30d * 1.3::DOUBLE)
ORDER BY Priority_Rank LIMIT 50
