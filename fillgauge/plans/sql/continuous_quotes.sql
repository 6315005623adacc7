-- uses: nearest_seconds, listed_instruments
-- The continuous quotes, once per instrument of their listing, with their second and matching key.
SELECT m.*, l.isin, m.primary_mic AS venue, l.isin || '_' || m.primary_mic AS isin_venue, s.time,
       if(isnan(best_bid_price), NULL, best_bid_price) AS bid,
       if(isnan(best_ask_price), NULL, best_ask_price) AS ask
FROM marketdata m
JOIN listed_instruments l ON l.id IS NOT DISTINCT FROM m.listing_id
LEFT JOIN nearest_seconds s ON s.instant = m.event_timestamp
WHERE market_state = 'CONTINUOUS_TRADING'
