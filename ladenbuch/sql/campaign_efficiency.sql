SELECT * FROM (
    WITH rates AS (
        SELECT c.Day, c.Currency, r.rate
        FROM (SELECT Currency, unnest(generate_series(DATE '2024-03-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS Day
              FROM (SELECT DISTINCT Currency FROM exchange_rates)) c
        ASOF LEFT JOIN (SELECT Currency, Rate_Date, avg(Rate_To_EUR) AS rate FROM exchange_rates
                        WHERE Rate_To_EUR IS NOT NULL GROUP BY 1, 2) r
          ON c.Currency = r.Currency AND c.Day >= r.Rate_Date
    ),
    converted AS (
        SELECT m.*, m.Spend_Amount * CASE WHEN m.Currency = 'EUR' THEN 1.0 ELSE r.rate END AS eur
        FROM marketing_spend m LEFT JOIN rates r ON r.Currency = m.Currency AND r.Day = m.Spend_Date
    )
    SELECT date_trunc('month', Spend_Date)::DATE AS Month, Campaign_Code, Lead_Source,
           coalesce(sum(CAST(eur AS DECIMAL(38,10)))::DOUBLE, 0.0) AS Spend_EUR,
           sum(Impressions) AS Impressions, sum(Clicks) AS Clicks,
           100.0 * sum(Clicks) / NULLIF(sum(Impressions), 0) AS CTR_Pct,
           coalesce(sum(CAST(eur AS DECIMAL(38,10)))::DOUBLE, 0.0) / NULLIF(sum(Clicks), 0) AS CPC_EUR,
           count(*) FILTER (WHERE eur IS NULL) AS Unconverted_Rows
    FROM converted GROUP BY 1, 2, 3
)
