-- uses: real_fills, order_chain_roots, order_shortfall
WITH chain_fills AS (
    SELECT root_order_id AS order_id, sum(abs(quantity))::BIGINT AS shares,
           sum(abs(quantity) * price) / sum(abs(quantity)) AS paid
    FROM real_fills JOIN order_chain_roots USING (order_id)
    GROUP BY root_order_id
)
SELECT order_id AS root_order_id, arrival_mid, coalesce(shares, 0) AS filled_quantity,
       coalesce(shares, 0) / abs(order_quantity) AS fill_rate, paid AS average_price,
       10000 * sign(order_quantity) * (paid - arrival_mid) / arrival_mid AS shortfall_bps
FROM order_shortfall
JOIN parent_orders USING (order_id)
JOIN order_chain_roots USING (order_id)
LEFT JOIN chain_fills USING (order_id)
WHERE depth = 0
