-- Where events of a shipment share the latest Event_At, either status is correct.
SELECT Shipping_ID, count(*) AS Events, arg_max(Event_Status, Event_At) AS Latest_Status, max(Event_At) AS Latest_Event_At,
       min(Dispatched_At) AS Dispatched_At, max(Delivered_At) AS Delivered_At,
       (epoch_us(max(Delivered_At)) - epoch_us(min(Dispatched_At))) / 86400000000.0 AS Delivery_Days,
       max(Carrier) AS Carrier
FROM (SELECT DISTINCT * FROM logistics_transport)
GROUP BY Shipping_ID
