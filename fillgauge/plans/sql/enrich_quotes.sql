-- uses: filter_market_state
SELECT q.* EXCLUDE (best_bid_size, best_ask_size), isin, id, currency, primary_ticker
FROM filter_market_state q LEFT JOIN refdata ON id IS NOT DISTINCT FROM listing_id
