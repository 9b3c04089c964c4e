SELECT Transaction_ID, Logistics_Key, Channel, Processing_Time_Days, 'PROCESSING_DELAY_P90' AS Alert_Type
FROM fact WHERE Processing_Time_Days >= (SELECT P90_Days FROM p90)
