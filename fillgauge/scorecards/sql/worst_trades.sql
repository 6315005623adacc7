-- uses: scored_trades
SELECT venue, date,
       row_number() OVER (
           PARTITION BY venue, date ORDER BY slippage, tradetime, trade_id NULLS LAST, isin
       )::INT AS place,
       trade_id, isin, tradetime, slippage
FROM scored_trades
WHERE best_ask > best_bid
QUALIFY place <= 10
