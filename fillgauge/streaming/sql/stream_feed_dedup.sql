SELECT DISTINCT trade_id, isin, venue, tradetime, phase, quantity, if(isnan(price), NULL, price) AS price
FROM execution_feed
