-- uses: trade_scores
SELECT trade_id, isin, venue, tradetime, best_bid, best_ask, slippage FROM trade_scores
