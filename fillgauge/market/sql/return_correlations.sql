-- uses: sound_quotes
WITH returns AS (
    SELECT listing_id, bar_start, ln(close / lag(close) OVER (PARTITION BY listing_id ORDER BY bar_start)) AS r
    FROM (
        SELECT listing_id, date_trunc('hour', event_timestamp) AS bar_start, arg_max(mid, recency) AS close
        FROM sound_quotes
        GROUP BY listing_id, bar_start
    )
    QUALIFY r IS NOT NULL
)
SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, count(*) AS num_bars, corr(a.r, b.r) AS correlation
FROM returns a JOIN returns b ON a.bar_start = b.bar_start AND a.listing_id < b.listing_id
GROUP BY listing_a, listing_b
HAVING num_bars >= 10 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND correlation >= 0.5
