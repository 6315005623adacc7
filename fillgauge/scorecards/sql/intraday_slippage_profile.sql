-- uses: scored_trades
SELECT venue, (hour(tradetime) * 2 + minute(tradetime) // 30)::INT AS slot, count(*) AS num_scored,
       count(*) / sum(count(*)) OVER (PARTITION BY venue) AS share, median(slippage) AS median_slippage
FROM scored_trades
GROUP BY venue, slot
