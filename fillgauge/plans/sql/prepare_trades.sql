-- uses: listed_trades
SELECT * EXCLUDE (time, isin_venue) REPLACE (if(isnan(price), NULL, price) AS price) FROM listed_trades
