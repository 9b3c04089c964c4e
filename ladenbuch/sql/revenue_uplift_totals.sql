SELECT sum(CAST(b AS DECIMAL(38,2)))::DOUBLE AS Total_Baseline_EUR,
       sum(CAST(u AS DECIMAL(38,2)))::DOUBLE AS Total_Uplift_EUR,
       (sum(CAST(u AS DECIMAL(38,2))) - sum(CAST(b AS DECIMAL(38,2))))::DOUBLE AS Incremental_EUR
FROM (SELECT b, round_even(b * 1.15::DOUBLE * 100.0, 0) / 100.0 AS u
      FROM (SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS b FROM fact GROUP BY Lead_Source))
