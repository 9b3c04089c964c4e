SELECT Product_Key, Max_Ratio,
       CASE WHEN Max_Ratio > 2 THEN 'Critical' WHEN Max_Ratio > 1.3::DOUBLE THEN 'High' ELSE 'Normal' END AS Risk_Tier,
       CASE WHEN Max_Ratio > 2 THEN 'Emergency reorder' WHEN Max_Ratio > 1.3::DOUBLE THEN 'Scheduled reorder'
            ELSE 'Monitor weekly' END AS Action
FROM (SELECT Product_Key, max(CASE WHEN MA_30d <> 0 THEN MA_7d / MA_30d END) AS Max_Ratio FROM inventory GROUP BY 1)
