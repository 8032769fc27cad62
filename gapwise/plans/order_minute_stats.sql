-- Orders per UTC minute of order_time over distinct orders, with price statistics.
SELECT to_timestamp((epoch_ms(order_time) - epoch_ms(order_time) % 60000) / 1000) AS minute_start,
       count(*) AS orders, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, sum(price) AS total_price
FROM (SELECT DISTINCT order_id, price, order_time FROM order_stream)
GROUP BY 1
