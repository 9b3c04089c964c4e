SELECT t AS Total_Revenue_EUR, n AS Orders, rev_sum / rev_n AS Avg_Order_EUR, ret AS Returns,
       100.0 * ret / n AS Return_Rate_Pct, avg_days AS Avg_Processing_Days,
       (SELECT count(DISTINCT CASE WHEN MA_7d > MA_30d * 1.3::DOUBLE THEN Product_Key END) FROM inventory) AS At_Risk_Products,
       round_even(t / NULLIF(round_even(t * 0.05::DOUBLE * 100.0, 0) / 100.0, 0) * 100.0, 0) / 100.0 AS ROAS,
       (SELECT avg(c) FROM (SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS c
                            FROM fact GROUP BY Customer_Key)) AS Avg_CLV_EUR,
       100.0 * wholesale / t AS Wholesale_Revenue_Share_Pct, avg_feedback AS Avg_Feedback,
       (SELECT sum(CAST(round_even(b * 1.15::DOUBLE * 100.0, 0) / 100.0 AS DECIMAL(38,2)))::DOUBLE
        FROM (SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS b FROM fact GROUP BY Lead_Source))
           AS Uplift_Target_EUR
FROM (
    SELECT coalesce(sum(CAST(Revenue_EUR AS DECIMAL(38,2))), 0)::DOUBLE AS t, count(*) AS n,
           sum(CAST(Revenue_EUR AS DECIMAL(38,2)))::DOUBLE AS rev_sum, count(Revenue_EUR) AS rev_n,
           coalesce(sum(Return_Status), 0)::BIGINT AS ret, avg(Processing_Time_Days) AS avg_days,
           coalesce(sum(CASE WHEN Is_Wholesale THEN CAST(Revenue_EUR AS DECIMAL(38,2)) END), 0)::DOUBLE AS wholesale,
           avg(Customer_Feedback) AS avg_feedback
    FROM fact
)
