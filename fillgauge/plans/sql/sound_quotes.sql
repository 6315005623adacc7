-- Continuous quotes that one could trade on. The higher a quote's recency, the later it counts.
SELECT listing_id, primary_mic, event_timestamp, CAST(event_timestamp AS DATE) AS date,
       best_bid_price AS bid, best_ask_price AS ask, best_bid_size, best_ask_size,
       (bid + ask) / 2 AS mid,
       20000 * (ask - bid) / (ask + bid) AS spread_bps,
       dense_rank() OVER (ORDER BY event_timestamp, best_bid_price, best_ask_price DESC) AS recency
FROM marketdata
WHERE market_state = 'CONTINUOUS_TRADING' AND listing_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND isfinite(best_bid_price) AND isfinite(best_ask_price)
  AND 0 < best_bid_price AND best_bid_price <= best_ask_price
