SELECT * FROM marketdata WHERE market_state = 'CONTINUOUS_TRADING'
