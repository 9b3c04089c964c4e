SELECT Store_Code, Product_SKU, Snapshot_Id, Snapshot_Date, Stock_On_Hand, On_Order, Recorded_At
FROM (SELECT *, row_number() OVER (PARTITION BY Store_Code, Product_SKU
                                   ORDER BY Snapshot_Date DESC, Recorded_At DESC, Snapshot_Id DESC) AS k
      FROM inventory_levels)
WHERE k = 1
