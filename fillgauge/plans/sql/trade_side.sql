SELECT trade_id, quantity, if(quantity < 0, 2, 1) AS side FROM executions
