-- uses: sound_quotes
SELECT listing_id, event_timestamp, bid AS best_bid_price, ask AS best_ask_price,
       median(mid) OVER recent AS reference_mid, mid / reference_mid - 1 AS deviation
FROM (SELECT DISTINCT listing_id, date, event_timestamp, bid, ask, mid, recency FROM sound_quotes)
WINDOW recent AS (PARTITION BY listing_id, date ORDER BY recency ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND abs(deviation) > 0.03
