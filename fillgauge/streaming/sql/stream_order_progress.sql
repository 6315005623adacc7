-- uses: fills_per_order
SELECT f.*,
       CASE WHEN order_quantity IS NULL THEN 'unknown'
            WHEN filled_quantity < abs(order_quantity) THEN 'partial'
            WHEN filled_quantity = abs(order_quantity) THEN 'filled'
            ELSE 'overfilled' END AS status
FROM fills_per_order f LEFT JOIN parent_orders o ON o.order_id = f.order_id
