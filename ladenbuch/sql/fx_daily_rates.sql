SELECT c.Day, c.Currency, r.Rate_Date AS Source_Date, r.rate AS Rate_To_EUR
FROM (SELECT Currency, unnest(generate_series(DATE '2024-03-01', DATE '2026-02-28', INTERVAL 1 DAY))::DATE AS Day
      FROM (SELECT DISTINCT Currency FROM exchange_rates)) c
ASOF LEFT JOIN (SELECT Currency, Rate_Date, avg(Rate_To_EUR) AS rate FROM exchange_rates
                WHERE Rate_To_EUR IS NOT NULL GROUP BY 1, 2) r
  ON c.Currency = r.Currency AND c.Day >= r.Rate_Date
