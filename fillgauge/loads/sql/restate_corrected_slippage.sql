-- uses: trade_scores, net_corrections
SELECT trade_id, isin, venue, tradetime, cancelled, slippage AS old_slippage,
       if(isfinite(ratio) AND NOT cancelled, ratio, NULL) AS new_slippage
FROM (
    SELECT *, coalesce(new_price, price) AS paid,
           if(coalesce(new_quantity, quantity) < 0, paid - best_bid, best_ask - paid)
               / nullif(best_ask - best_bid, 0) AS ratio
    FROM trade_scores JOIN net_corrections USING (trade_id)
)
