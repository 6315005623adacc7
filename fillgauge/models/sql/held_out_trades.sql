-- uses: scored_trades
-- The trades that the slippage model is tested on, with the value that it should predict.
SELECT trade_id, isin, venue, tradetime, greatest(-1, least(2, slippage)) AS actual
FROM scored_trades
WHERE best_ask > best_bid AND date >= DATE '2024-03-07'
