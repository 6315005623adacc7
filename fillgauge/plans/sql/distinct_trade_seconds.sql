-- uses: continuous_trades
SELECT isin_venue, time, count(*) AS num_trades
FROM continuous_trades
WHERE isin_venue IS NOT NULL AND time IS NOT NULL
GROUP BY isin_venue, time
