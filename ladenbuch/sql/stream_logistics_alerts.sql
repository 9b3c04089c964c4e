SELECT Transaction_ID, Shipping_ID, Channel, Processing_Time_Days, 'PROCESSING_DELAY_P90' AS Alert_Type
FROM silver WHERE Processing_Time_Days >= 9
