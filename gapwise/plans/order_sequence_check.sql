-- The order source's promises checked over the landed rows.
SELECT count(*) AS table_rows,
       count(DISTINCT order_id) AS distinct_ids,
       min(order_id) AS min_id,
       max(order_id) AS max_id,
       max(order_id) - min(order_id) + 1 - count(DISTINCT order_id) AS missing_ids,
       count(*) - count(DISTINCT order_id) AS repeated_rows,
       count(DISTINCT CASE WHEN price < 1 OR price > 1000 THEN order_id END) AS price_out_of_range
FROM order_stream
