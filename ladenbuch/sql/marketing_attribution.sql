SELECT Lead_Source, Revenue_EUR, Orders, Unique_Customers, Simulated_Spend_EUR,
       round_even(Simulated_Spend_EUR / Unique_Customers * 100.0, 0) / 100.0 AS CAC_EUR,
       round_even(Revenue_EUR / NULLIF(Simulated_Spend_EUR, 0) * 100.0, 0) / 100.0 AS ROAS
FROM (
    SELECT *, round_even(Revenue_EUR * 0.05::DOUBLE * 100.0, 0) / 100.0 AS Simulated_Spend_EUR
    FROM (
        SELECT Lead_Source, coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Revenue_EUR,
               count(Transaction_ID) AS Orders, count(DISTINCT Customer_Key) AS Unique_Customers
        FROM fact GROUP BY Lead_Source
    )
)
