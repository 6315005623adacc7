-- uses: continuous_trades, quote_context
SELECT trade_id, side, price, best_bid, best_ask,
       if(spread = 0 AND gain < 0, '-Infinity'::DOUBLE, gain / nullif(spread, 0)) AS slippage
FROM (
    SELECT *, best_ask - best_bid AS spread, if(side = 2, price - best_bid, best_ask - price) AS gain
    FROM continuous_trades LEFT JOIN quote_context USING (isin_venue, time)
)
