-- uses: quote_context
SELECT isin_venue, time, best_bid_1s, best_ask_1s FROM quote_context
