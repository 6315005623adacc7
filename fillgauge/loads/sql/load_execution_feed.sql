-- uses: typed_messages
SELECT *,
       CASE WHEN trade_id IS NULL THEN 'no_id'
            WHEN tradetime IS NULL THEN 'bad_time'
            WHEN row_number() OVER latest_first = 1 THEN 'accepted'
            ELSE 'superseded' END AS status
FROM typed_messages
WINDOW latest_first AS (
    PARTITION BY trade_id, tradetime IS NULL
    ORDER BY received_at DESC, price DESC NULLS LAST, quantity DESC NULLS LAST, tradetime DESC,
             isin DESC NULLS LAST, venue DESC NULLS LAST, phase DESC NULLS LAST, raw_tradetime DESC
)
