SELECT count(DISTINCT trade_id) AS num_executions FROM executions
