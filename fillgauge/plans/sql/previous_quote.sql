-- uses: quote_context
SELECT isin_venue, time, best_bid_min_1s, best_ask_min_1s FROM quote_context
