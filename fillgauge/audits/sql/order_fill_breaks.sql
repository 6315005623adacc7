-- uses: real_fills
SELECT f.order_id, count(*) AS num_fills,
       count(*) FILTER (o.order_id IS NULL) AS num_without_order,
       count(*) FILTER (f.isin <> o.isin) AS num_other_instrument,
       count(*) FILTER (sign(quantity) = -sign(order_quantity)) AS num_other_side,
       count(*) FILTER (tradetime < arrival_time) AS num_before_arrival,
       greatest(sum(abs(quantity)) - abs(order_quantity), 0)::BIGINT AS excess_quantity
FROM real_fills f LEFT JOIN parent_orders o ON o.order_id = f.order_id
WHERE f.order_id IS NOT NULL
GROUP BY f.order_id, order_quantity
HAVING num_without_order + num_other_instrument + num_other_side + num_before_arrival + excess_quantity > 0
