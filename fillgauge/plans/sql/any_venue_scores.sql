-- uses: continuous_trades, continuous_quotes
-- Each continuous trade once, scored against its instrument's quotes from all venues.
SELECT * EXCLUDE (ratio), if(isfinite(ratio), ratio, NULL) AS slippage
FROM (
    SELECT *, if(side = 2, price - best_bid, best_ask - price) / nullif(best_ask - best_bid, 0) AS ratio
    FROM continuous_trades
    LEFT JOIN (
        SELECT isin, time, max(bid) AS best_bid, min(ask) AS best_ask FROM continuous_quotes GROUP BY isin, time
    ) USING (isin, time)
)
