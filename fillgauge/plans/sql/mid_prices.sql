-- uses: quote_context
SELECT isin_venue, time, mid_price, mid_price_min_1s, mid_price_1s FROM quote_context
