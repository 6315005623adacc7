-- uses: scored_trades
SELECT CASE grouping(account_id, strategy)
           WHEN 0 THEN 'account_strategy' WHEN 1 THEN 'account' WHEN 2 THEN 'strategy' ELSE 'total' END AS level,
       account_id, strategy, count(*) AS num_scored, avg(slippage) AS mean_slippage
FROM scored_trades LEFT JOIN parent_orders USING (order_id)
GROUP BY CUBE (account_id, strategy)
HAVING count(*) > 0
