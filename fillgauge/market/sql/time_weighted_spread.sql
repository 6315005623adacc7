-- uses: sound_quotes
WITH lives AS (
    SELECT listing_id, event_timestamp,
           least(60, (epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp)) / 1000000) AS seconds
    FROM (SELECT DISTINCT listing_id, event_timestamp FROM marketdata WHERE event_timestamp IS NOT NULL)
    WINDOW w AS (PARTITION BY listing_id ORDER BY event_timestamp)
), standing AS (
    SELECT DISTINCT ON (listing_id, event_timestamp) * FROM sound_quotes ORDER BY recency DESC
)
SELECT listing_id, date, sum(seconds) AS quoted_seconds, sum(seconds * spread_bps) / sum(seconds) AS spread_bps
FROM standing JOIN lives USING (listing_id, event_timestamp)
GROUP BY listing_id, date
