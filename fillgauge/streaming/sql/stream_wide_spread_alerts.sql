-- uses: sound_quotes
SELECT listing_id, date_trunc('minute', event_timestamp) - to_minutes(minutes_back) AS window_start,
       count(*) AS num_quotes, avg(spread_bps) AS mean_spread_bps
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM sound_quotes)
GROUP BY listing_id, window_start
HAVING num_quotes >= 5 AND mean_spread_bps > 30
