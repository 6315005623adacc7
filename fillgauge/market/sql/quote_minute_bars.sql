-- uses: sound_quotes
SELECT listing_id, date_trunc('minute', event_timestamp) AS minute_start,
       arg_min(mid, recency) AS open_mid, max(mid) AS high_mid, min(mid) AS low_mid, arg_max(mid, recency) AS close_mid,
       avg(ask - bid) AS mean_spread, count(*) AS num_quotes
FROM sound_quotes
GROUP BY listing_id, minute_start
