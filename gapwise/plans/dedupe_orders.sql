-- One row per order id.
SELECT DISTINCT order_id, price, order_time FROM order_stream
