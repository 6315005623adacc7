SELECT * FROM executions WHERE phase = 'CONTINUOUS_TRADING'
