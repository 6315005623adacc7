-- uses: sound_quotes
WITH days AS (
    SELECT listing_id, date, min(event_timestamp) AS first_quote, max(event_timestamp) AS last_quote
    FROM sound_quotes
    GROUP BY listing_id, date
), grid AS (
    SELECT listing_id, grid_time
    FROM (SELECT *, unnest(generate_series(date::TIMESTAMP, last_quote, INTERVAL 5 MINUTE)) AS grid_time FROM days)
    WHERE grid_time >= first_quote
), standing AS (
    SELECT DISTINCT ON (listing_id, event_timestamp) * FROM sound_quotes ORDER BY recency DESC
)
SELECT g.listing_id, grid_time, event_timestamp AS quote_time, bid AS best_bid, ask AS best_ask
FROM grid g ASOF JOIN standing q ON q.listing_id = g.listing_id AND event_timestamp <= grid_time
