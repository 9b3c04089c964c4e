SELECT Channel, r AS Revenue_EUR, 100.0 * r / (SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE FROM fact) AS Revenue_Share_Pct,
       n AS Orders, 100.0 * ret / n AS Return_Rate_Pct
FROM (SELECT Channel, coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS r, count(*) AS n, sum(Return_Status) AS ret FROM fact GROUP BY 1)
