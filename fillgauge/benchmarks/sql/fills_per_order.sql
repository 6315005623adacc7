-- uses: real_fills
SELECT order_id, count(*) AS num_fills, sum(abs(quantity))::BIGINT AS filled_quantity,
       sum(abs(quantity) * price) / sum(abs(quantity)) AS average_price, max(tradetime) AS last_fill_time
FROM real_fills
WHERE order_id IS NOT NULL
GROUP BY order_id
