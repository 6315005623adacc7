-- uses: continuous_quotes, continuous_trades, probe_seconds
SELECT isin_venue, time, listing_id, event_timestamp, best_bid_price, best_ask_price,
       EXISTS (FROM continuous_trades t WHERE t.isin_venue = q.isin_venue AND t.time = q.time) AS in_trade_second
FROM continuous_quotes q SEMI JOIN probe_seconds USING (isin_venue, time)
