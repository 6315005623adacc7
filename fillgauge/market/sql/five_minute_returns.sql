-- uses: sound_quotes
SELECT listing_id, date, bar_start,
       ln(close / lag(close) OVER (PARTITION BY listing_id, date ORDER BY bar_start)) AS bar_return
FROM (
    SELECT listing_id, date, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS bar_start,
           arg_max(mid, recency) AS close
    FROM sound_quotes
    GROUP BY listing_id, date, bar_start
)
QUALIFY bar_return IS NOT NULL
