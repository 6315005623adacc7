-- uses: sound_quotes
SELECT DISTINCT ON (listing_id) listing_id, event_timestamp, bid AS best_bid, ask AS best_ask, mid AS mid_price
FROM sound_quotes
ORDER BY recency DESC
