SELECT Lead_Source, Stock_State, count(*) AS Viewed_Products, count(*) FILTER (WHERE bought) AS Converted,
       100.0::DOUBLE * count(*) FILTER (WHERE bought) / count(*) AS Conversion_Rate_Pct
FROM (
    WITH events AS (
        SELECT DISTINCT * FROM web_traffic WHERE epoch_us(Ingested_At) - epoch_us(Event_Time) <= 86400000000::BIGINT
    ),
    gaps AS (
        SELECT *, coalesce(epoch_us(Event_Time) - epoch_us(lag(Event_Time) OVER w) > 1800000000::BIGINT, true)::INT AS starts
        FROM events WINDOW w AS (PARTITION BY Session_Cookie ORDER BY Event_Time, Event_Id)
    ),
    numbered AS (
        SELECT *, sum(starts) OVER (PARTITION BY Session_Cookie ORDER BY Event_Time, Event_Id ROWS UNBOUNDED PRECEDING) AS visit
        FROM gaps
    ),
    visits AS (
        SELECT Session_Cookie, visit, (min(Event_Time) AT TIME ZONE 'UTC')::DATE AS day, bool_or(Event_Type = 'purchase') AS bought,
               arg_min({'v': Lead_Source}, (Event_Time, Event_Id)).v AS Lead_Source
        FROM numbered GROUP BY 1, 2
    ),
    viewed AS (
        SELECT DISTINCT Session_Cookie, visit, Product_SKU FROM numbered
        WHERE Event_Type = 'page_view' AND Product_SKU IS NOT NULL
    ),
    newest AS (
        SELECT v.Session_Cookie, v.visit, v.Product_SKU, i.Store_Code,
               arg_max({'v': Stock_On_Hand}, (Snapshot_Date, Recorded_At, Snapshot_Id)).v AS stock
        FROM viewed v JOIN visits USING (Session_Cookie, visit)
        JOIN inventory_levels i ON i.Product_SKU = v.Product_SKU AND i.Snapshot_Date < day
        JOIN store_metadata s ON s.Store_Code = i.Store_Code AND s.Store_Type = 'online'
        GROUP BY 1, 2, 3, 4
    )
    SELECT any_value(Lead_Source) AS Lead_Source, any_value(bought) AS bought,
           CASE WHEN max(stock) > 0 THEN 'in' WHEN min(stock) <= 0 THEN 'out' ELSE 'unknown' END AS Stock_State
    FROM viewed JOIN visits USING (Session_Cookie, visit) LEFT JOIN newest USING (Session_Cookie, visit, Product_SKU)
    GROUP BY Session_Cookie, visit, Product_SKU
)
GROUP BY 1, 2
