SELECT Lead_Source, Orders, Unique_Customers, rev::DOUBLE AS Revenue_EUR,
       round(rev * 0.05, 2)::DOUBLE AS Simulated_Spend_EUR,
       round(rev * 0.05 / Unique_Customers, 2)::DOUBLE AS CAC_EUR,
       round(rev / NULLIF(rev * 0.05, 0), 2)::DOUBLE AS ROAS
FROM (
    SELECT Lead_Source, count(Transaction_ID) AS Orders, count(DISTINCT Customer_Key) AS Unique_Customers,
           sum(CAST(Revenue_EUR AS DECIMAL(38,2))) AS rev
    FROM fact GROUP BY 1
)
