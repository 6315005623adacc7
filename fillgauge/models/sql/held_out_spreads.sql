-- uses: sound_quotes
-- The half-hours that the spread forecast is tested on, with their actual spread.
SELECT listing_id, time_bucket(INTERVAL 30 MINUTE, event_timestamp) AS bar_start, avg(spread_bps) AS actual_bps
FROM sound_quotes
WHERE date >= DATE '2024-03-07'
GROUP BY listing_id, bar_start
