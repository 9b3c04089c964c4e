SELECT CASE GROUPING(s.State_Full, s.City, s.Store_Code) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
            WHEN 3 THEN 'state' ELSE 'national' END AS Level,
       s.State_Full, s.City, s.Store_Code,
       coalesce(sum(CAST(f.Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Revenue_EUR,
       count(f.Transaction_ID) AS Orders
FROM fact f JOIN dim_stores s ON f.Store_Key = s.Store_Key
GROUP BY ROLLUP (s.State_Full, s.City, s.Store_Code)
