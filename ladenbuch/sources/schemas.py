"""Declared schemas of the nine raw sources, bound by column name."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
I = T.IntegerType()
L = T.LongType()
DB = T.DoubleType()
B = T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SALES_TEXT_COLUMNS = [
    "Transaction_ID", "Date", "Customer_Ref", "Product_SKU", "Store_Code", "Shipping_ID",
    "City", "State", "Postal_Code", "Discount_Code", "Unit_Price_EUR", "Quantity", "Channel",
    "Payment_Method", "Lead_Source", "Return_Status", "Is_Wholesale", "Customer_Feedback",
    "Processing_Time_Days", "Regional_Manager", "Internal_Notes",
]

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "sales_master": _schema(*[(c, S) for c in SALES_TEXT_COLUMNS], ("Ingested_At", TS)),
    "crm_customers": _schema(
        ("Customer_Ref", S), ("Full_Name", S), ("Email", S), ("Phone", S), ("City", S),
        ("State", S), ("Postal_Code", S), ("Birth_Year", I), ("Signup_Date", D),
        ("Loyalty_Tier", S), ("Marketing_Consent", B), ("Updated_At", TS),
    ),
    "product_catalog": _schema(
        ("Product_SKU", S), ("Product_Name", S), ("Category", S), ("Brand", S),
        ("List_Price_EUR", DB), ("VAT_Class", S), ("Reorder_Qty", I), ("Lead_Time_Days", I),
        ("Is_Active", B), ("Updated_At", TS),
    ),
    "store_metadata": _schema(
        ("Store_Code", S), ("Store_Name", S), ("City", S), ("State", S), ("Postal_Code", S),
        ("Opened_On", D), ("Floor_Area_M2", I), ("Store_Type", S), ("Regional_Manager", S),
    ),
    "exchange_rates": _schema(("Rate_Date", D), ("Currency", S), ("Rate_To_EUR", DB)),
    "logistics_transport": _schema(
        ("Shipping_ID", S), ("Carrier", S), ("Warehouse", S), ("Event_Status", S),
        ("Event_At", TS), ("Dispatched_At", TS), ("Delivered_At", TS), ("Weight_Kg", DB),
        ("Cost_EUR", DB),
    ),
    "marketing_spend": _schema(
        ("Spend_Id", L), ("Spend_Date", D), ("Lead_Source", S), ("Campaign_Code", S),
        ("Spend_Amount", DB), ("Currency", S), ("Impressions", L), ("Clicks", L),
    ),
    "inventory_levels": _schema(
        ("Snapshot_Id", L), ("Snapshot_Date", D), ("Store_Code", S), ("Product_SKU", S),
        ("Stock_On_Hand", L), ("On_Order", L), ("Recorded_At", TS),
    ),
    "web_traffic": _schema(
        ("Event_Id", L), ("Event_Time", TS), ("Ingested_At", TS), ("Session_Cookie", S),
        ("Customer_Ref", S), ("Event_Type", S), ("Page_Path", S), ("Product_SKU", S),
        ("Channel", S), ("Lead_Source", S), ("Order_Value_EUR", DB), ("User_Agent", S),
    ),
}

SOURCE_NAMES = list(SOURCE_SCHEMAS)

# Tables of the purchasing department, which are not part of the nightly extract.
PURCHASING_SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": _schema(
        ("Order_Line_Id", L), ("Ordered_At", TS), ("Store_Code", S), ("Product_SKU", S), ("Ordered_Qty", L),
    ),
    "goods_receipts": _schema(("Receipt_Id", L), ("Order_Line_Id", L), ("Received_At", TS), ("Received_Qty", L)),
}
