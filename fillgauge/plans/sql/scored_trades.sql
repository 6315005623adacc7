-- uses: trade_scores
SELECT * FROM trade_scores WHERE slippage IS NOT NULL
