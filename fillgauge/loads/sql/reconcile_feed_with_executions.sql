-- uses: load_execution_feed
WITH latest AS (
    SELECT * FROM load_execution_feed WHERE status = 'accepted'
), booked AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price), count(*) OVER (PARTITION BY trade_id) AS bookings
    FROM executions
    WHERE trade_id IS NOT NULL
), compared AS (
    SELECT coalesce(b.trade_id, m.trade_id) AS trade_id,
           concat_ws(',',
                     if(m.isin IS DISTINCT FROM b.isin, 'isin', NULL),
                     if(m.venue IS DISTINCT FROM b.venue, 'venue', NULL),
                     if(m.tradetime IS DISTINCT FROM b.tradetime, 'tradetime', NULL),
                     if(m.phase IS DISTINCT FROM b.phase, 'phase', NULL),
                     if(m.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
                     if(m.price IS DISTINCT FROM b.price, 'price', NULL)) AS differing,
           CASE WHEN bookings > 1 THEN 'booked_twice'
                WHEN b.trade_id IS NULL THEN 'not_booked'
                WHEN m.trade_id IS NULL THEN 'not_reported'
                WHEN differing <> '' THEN 'differs' END AS break_type
    FROM booked b FULL JOIN latest m ON b.trade_id = m.trade_id
)
SELECT DISTINCT trade_id, break_type, if(break_type = 'differs', differing, NULL) AS differing_columns
FROM compared
WHERE break_type IS NOT NULL
