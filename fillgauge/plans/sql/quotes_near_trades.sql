-- uses: continuous_quotes, probe_seconds
SELECT listing_id, primary_mic, event_timestamp, market_state, best_bid_price, best_ask_price, isin_venue, time
FROM continuous_quotes SEMI JOIN probe_seconds USING (isin_venue, time)
