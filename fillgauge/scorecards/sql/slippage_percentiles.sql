-- uses: scored_trades
SELECT isin, venue, count(*) AS num_scored,
       quantile_cont(slippage, 0.05) AS p05, quantile_cont(slippage, 0.25) AS p25, quantile_cont(slippage, 0.5) AS p50,
       quantile_cont(slippage, 0.75) AS p75, quantile_cont(slippage, 0.95) AS p95
FROM scored_trades
GROUP BY isin, venue
