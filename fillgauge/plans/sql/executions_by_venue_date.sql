SELECT venue, CAST(tradetime AS DATE) AS date, count(trade_id) AS num_trades
FROM executions
WHERE venue IS NOT NULL AND tradetime IS NOT NULL
GROUP BY ALL
