SELECT * FROM (
    WITH rates AS (
        SELECT c.Day, c.Currency, r.rate
        FROM (SELECT Currency, unnest(generate_series(DATE '2024-03-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS Day
              FROM (SELECT DISTINCT Currency FROM exchange_rates)) c
        ASOF LEFT JOIN (SELECT Currency, Rate_Date, avg(Rate_To_EUR) AS rate FROM exchange_rates
                        WHERE Rate_To_EUR IS NOT NULL GROUP BY 1, 2) r
          ON c.Currency = r.Currency AND c.Day >= r.Rate_Date
    ),
    attribution AS (
        SELECT Lead_Source, coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS Revenue_EUR,
               count(DISTINCT Customer_Key) AS Unique_Customers
        FROM fact GROUP BY 1
    ),
    spend AS (
        SELECT m.Lead_Source,
               sum(CAST(m.Spend_Amount * CASE WHEN m.Currency = 'EUR' THEN 1.0 ELSE r.rate END AS DECIMAL(38,10)))::DOUBLE AS s,
               count(*) FILTER (WHERE m.Currency <> 'EUR' AND r.rate IS NULL) AS unconverted
        FROM marketing_spend m LEFT JOIN rates r ON r.Currency = m.Currency AND r.Day = m.Spend_Date
        WHERE m.Lead_Source IS NOT NULL GROUP BY 1
    )
    SELECT a.Lead_Source, a.Revenue_EUR, a.Unique_Customers, coalesce(s.s, 0.0) AS Actual_Spend_EUR,
           round_even(coalesce(s.s, 0.0) / a.Unique_Customers * 100.0, 0) / 100.0 AS CAC_EUR,
           round_even(a.Revenue_EUR / NULLIF(coalesce(s.s, 0.0), 0) * 100.0, 0) / 100.0 AS ROAS,
           coalesce(s.unconverted, 0) AS Unconverted_Rows
    FROM attribution a LEFT JOIN spend s ON s.Lead_Source = a.Lead_Source
)
