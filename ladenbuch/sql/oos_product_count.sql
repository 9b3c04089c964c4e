SELECT count(DISTINCT CASE WHEN MA_7d > MA_30d * 1.3::DOUBLE THEN Product_Key END) AS Flagged_Products,
       count(DISTINCT Product_Key) AS Total_Products,
       100.0 * count(DISTINCT CASE WHEN MA_7d > MA_30d * 1.3::DOUBLE THEN Product_Key END) / count(DISTINCT Product_Key) AS Flagged_Share_Pct
FROM inventory
