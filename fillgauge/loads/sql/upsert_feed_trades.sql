-- uses: load_execution_feed
WITH latest AS (
    SELECT * FROM load_execution_feed WHERE status = 'accepted'
), booked AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM executions
)
SELECT *, 'unchanged' AS outcome FROM booked ANTI JOIN latest USING (trade_id)
UNION ALL
SELECT m.trade_id, m.isin, m.venue, m.tradetime, m.phase, m.quantity, m.price, b.order_id, b.remark,
       CASE WHEN b.trade_id IS NULL THEN 'inserted'
            WHEN m.isin IS DISTINCT FROM b.isin OR m.venue IS DISTINCT FROM b.venue
              OR m.tradetime IS DISTINCT FROM b.tradetime OR m.phase IS DISTINCT FROM b.phase
              OR m.quantity IS DISTINCT FROM b.quantity OR m.price IS DISTINCT FROM b.price THEN 'updated'
            ELSE 'unchanged' END
FROM latest m LEFT JOIN booked b ON b.trade_id = m.trade_id
