-- uses: filter_market_state
SELECT * RENAME (best_bid_price AS best_bid, best_ask_price AS best_ask) FROM filter_market_state
