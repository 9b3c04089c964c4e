SELECT p.Store_Code, m.Store_Name, m.City AS Store_City, m.Store_Type, m.Floor_Area_M2, p.Revenue_EUR, p.Orders,
       CASE WHEN m.Floor_Area_M2 > 0 THEN p.Revenue_EUR / m.Floor_Area_M2 END AS Revenue_per_m2
FROM (SELECT s.Store_Code, coalesce(sum(CAST(f.Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Revenue_EUR,
             count(f.Transaction_ID) AS Orders
      FROM fact f JOIN dim_stores s ON f.Store_Key = s.Store_Key GROUP BY 1) p
LEFT JOIN store_metadata m ON m.Store_Code = p.Store_Code
