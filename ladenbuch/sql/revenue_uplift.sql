SELECT Lead_Source, b AS Baseline_Revenue_EUR,
       round_even(b * 1.15::DOUBLE * 100.0, 0) / 100.0 AS Uplift_15pct_EUR,
       round_even(b * 0.15::DOUBLE * 100.0, 0) / 100.0 AS Incremental_EUR
FROM (SELECT Lead_Source, coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS b FROM fact GROUP BY 1)
