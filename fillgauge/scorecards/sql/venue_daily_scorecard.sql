-- uses: trade_scores
SELECT venue, date, side, count(*) AS num_trades, count(slippage) AS num_scored, avg(slippage) AS mean_slippage,
       sum(slippage * abs(quantity)) / nullif(sum(abs(quantity)) FILTER (slippage IS NOT NULL), 0) AS weighted_slippage,
       count(*) FILTER (slippage > 0) / nullif(count(slippage), 0) AS improved_share
FROM trade_scores
GROUP BY venue, date, side
