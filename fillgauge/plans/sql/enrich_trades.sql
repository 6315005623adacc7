-- uses: listed_trades
SELECT * EXCLUDE (date, side, time, isin_venue) FROM listed_trades
