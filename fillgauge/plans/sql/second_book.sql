-- uses: continuous_quotes
-- The best bid and ask of each instrument, venue and second.
SELECT isin, venue, time, max(bid) AS best_bid, min(ask) AS best_ask
FROM continuous_quotes
GROUP BY isin, venue, time
