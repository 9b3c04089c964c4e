SELECT Month, Tax_Class, count(*) AS Sales,
       coalesce(sum(net), 0)::DOUBLE AS Net_EUR, coalesce(sum(booked), 0)::DOUBLE AS VAT_Booked_EUR,
       coalesce(sum(due), 0)::DOUBLE AS VAT_Due_EUR,
       (coalesce(sum(booked), 0) - coalesce(sum(due), 0))::DOUBLE AS Overbooked_EUR
FROM (
    SELECT date_trunc('month', s."Date")::DATE AS Month,
           CASE WHEN r.Product_SKU IS NULL THEN 'standard' ELSE 'reduced' END AS Tax_Class,
           CAST(Net_Total_Calc AS DECIMAL(38,2)) AS net, CAST(VAT_Amount AS DECIMAL(38,2)) AS booked,
           CAST(round_even(Net_Total_Calc * (CASE WHEN r.Product_SKU IS NULL THEN 0.19 ELSE 0.07 END)::DOUBLE * 100.0::DOUBLE, 0)
                / 100.0::DOUBLE AS DECIMAL(38,2)) AS due
    FROM silver s LEFT JOIN (
        SELECT DISTINCT p.Product_SKU FROM product_catalog p
        WHERE p.VAT_Class = 'reduced'
          AND p.Updated_At = (SELECT max(Updated_At) FROM product_catalog q WHERE q.Product_SKU = p.Product_SKU)
    ) r USING (Product_SKU)
)
GROUP BY 1, 2
