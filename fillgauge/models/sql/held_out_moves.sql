-- uses: sound_quotes
-- The quotes that the mid-move model is tested on, with the move that followed.
WITH unambiguous AS (
    SELECT * FROM (SELECT DISTINCT * FROM sound_quotes)
    QUALIFY count(*) OVER (PARTITION BY listing_id, event_timestamp) = 1
)
SELECT listing_id, event_timestamp, lead(mid) OVER w > mid AS went_up
FROM unambiguous
WINDOW w AS (PARTITION BY listing_id ORDER BY event_timestamp)
QUALIFY lead(event_timestamp) OVER w <= event_timestamp + INTERVAL 1 SECOND
    AND abs(lead(mid) OVER w - mid) > 1e-9
    AND date >= DATE '2024-03-07'
