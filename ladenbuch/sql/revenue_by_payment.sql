SELECT Payment_Method, r AS Revenue_EUR,
       100.0 * r / (SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE FROM fact) AS Revenue_Share_Pct,
       n AS Orders
FROM (SELECT Payment_Method, coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS r, count(*) AS n
      FROM fact GROUP BY 1)
