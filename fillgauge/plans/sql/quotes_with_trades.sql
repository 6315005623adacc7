-- uses: continuous_quotes, matched_keys
SELECT listing_id, primary_mic, event_timestamp, market_state, best_bid_price, best_ask_price, isin_venue
FROM continuous_quotes SEMI JOIN matched_keys USING (isin_venue)
