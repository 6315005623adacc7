SELECT trade_id, tradetime, CAST(tradetime AS DATE) AS date FROM executions
