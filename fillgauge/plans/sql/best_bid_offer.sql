-- uses: continuous_quotes
SELECT isin_venue, time, max(bid) AS best_bid, min(ask) AS best_ask
FROM continuous_quotes
WHERE isin_venue IS NOT NULL AND time IS NOT NULL
GROUP BY isin_venue, time
