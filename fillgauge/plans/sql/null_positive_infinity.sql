SELECT * REPLACE (if(isfinite(price) OR price < 0, price, NULL) AS price) FROM executions
