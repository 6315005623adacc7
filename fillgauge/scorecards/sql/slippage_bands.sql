-- uses: trade_scores
SELECT venue,
       CASE WHEN slippage IS NULL THEN 'unscored'
            WHEN best_ask < best_bid THEN 'crossed'
            WHEN slippage < 0 THEN 'worse_than_quote'
            WHEN slippage = 0 THEN 'at_quote'
            WHEN slippage < 1 THEN 'inside_spread'
            WHEN slippage = 1 THEN 'at_own_side'
            ELSE 'beyond_own_side' END AS band,
       count(*) AS num_trades,
       count(*) / sum(count(*)) OVER (PARTITION BY venue) AS share
FROM trade_scores
GROUP BY venue, band
