-- Walk outwards from the roots. An order that is never reached lies on a cycle or leads into one.
WITH RECURSIVE rooted AS (
    SELECT order_id, order_id AS root_order_id, arrival_time AS root_arrival_time, 0::BIGINT AS depth
    FROM parent_orders o
    WHERE NOT EXISTS (FROM parent_orders p WHERE p.order_id = o.replaces_order_id)
    UNION ALL
    SELECT o.order_id, root_order_id, root_arrival_time, depth + 1
    FROM rooted r JOIN parent_orders o ON o.replaces_order_id = r.order_id
)
SELECT order_id, root_order_id, root_arrival_time, depth FROM parent_orders LEFT JOIN rooted USING (order_id)
