-- uses: nearest_seconds
SELECT listing_id, m.primary_mic, event_timestamp, market_state,
       if(isnan(best_bid_price), NULL, best_bid_price) AS best_bid_price,
       if(isnan(best_ask_price), NULL, best_ask_price) AS best_ask_price,
       s.time, isin, id, currency, primary_ticker, isin || '_' || m.primary_mic AS isin_venue
FROM marketdata m
LEFT JOIN refdata r ON r.id IS NOT DISTINCT FROM m.listing_id
LEFT JOIN nearest_seconds s ON s.instant = m.event_timestamp
WHERE market_state = 'CONTINUOUS_TRADING'
