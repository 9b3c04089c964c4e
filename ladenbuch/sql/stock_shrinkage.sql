, counts AS (
    SELECT *, lag(Snapshot_Date) OVER w AS Previous_Date, lag(Stock_On_Hand) OVER w AS before
    FROM (SELECT * FROM inventory_levels WHERE Stock_On_Hand IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY Store_Code, Product_SKU, Snapshot_Date
                                     ORDER BY Recorded_At DESC, Snapshot_Id DESC) = 1)
    WINDOW w AS (PARTITION BY Store_Code, Product_SKU ORDER BY Snapshot_Date)
),
received AS (
    SELECT o.Store_Code, o.Product_SKU, r.Received_At::DATE AS day, r.Received_Qty AS qty
    FROM (SELECT DISTINCT * FROM goods_receipts) r JOIN purchase_orders o USING (Order_Line_Id)
),
periods AS (
    SELECT Store_Code, Product_SKU, Snapshot_Date, Previous_Date, Stock_On_Hand, before,
           coalesce((SELECT sum(qty) FROM received r WHERE r.Store_Code = c.Store_Code AND r.Product_SKU = c.Product_SKU
                     AND r.day > c.Previous_Date AND r.day <= c.Snapshot_Date), 0)::BIGINT AS Received_Units,
           coalesce((SELECT sum(Quantity) FROM silver s WHERE s.Store_Code = c.Store_Code AND s.Product_SKU = c.Product_SKU
                     AND s."Date" > c.Previous_Date AND s."Date" <= c.Snapshot_Date AND s.Return_Status <> 1), 0) AS Sold_Units
    FROM counts c WHERE Previous_Date IS NOT NULL
)
SELECT * EXCLUDE (before), before + Received_Units - Sold_Units AS Expected_Stock,
       Stock_On_Hand - (before + Received_Units - Sold_Units) AS Unexplained_Units
FROM periods
