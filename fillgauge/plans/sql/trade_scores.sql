-- uses: continuous_trades, second_book
-- Each continuous trade once, with the book of its second and its slippage if that is finite.
SELECT * EXCLUDE (ratio), if(isfinite(ratio), ratio, NULL) AS slippage
FROM (
    SELECT *, if(side = 2, price - best_bid, best_ask - price) / nullif(best_ask - best_bid, 0) AS ratio
    FROM continuous_trades LEFT JOIN second_book USING (isin, venue, time)
)
