SELECT venue, CAST(tradetime AS DATE) AS date, count(trade_id) AS num_trades,
       count(*) FILTER (phase = 'CONTINUOUS_TRADING') AS num_continuous,
       sum(if(quantity > 0, quantity, 0))::BIGINT AS bought,
       sum(if(quantity < 0, -quantity, 0))::BIGINT AS sold
FROM executions
WHERE venue IS NOT NULL AND tradetime IS NOT NULL
GROUP BY ALL
