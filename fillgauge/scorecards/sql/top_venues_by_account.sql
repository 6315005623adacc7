SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, e.venue)::INT AS place,
       e.venue, count(*) AS num_fills, count(DISTINCT order_id) AS num_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS fill_share
FROM executions e JOIN parent_orders USING (order_id)
WHERE e.venue IS NOT NULL AND account_id IS NOT NULL
GROUP BY account_id, e.venue
QUALIFY place <= 5
