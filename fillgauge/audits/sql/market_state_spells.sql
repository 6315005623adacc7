WITH instants AS (
    SELECT listing_id, event_timestamp, min(market_state) AS market_state
    FROM marketdata
    WHERE listing_id IS NOT NULL AND event_timestamp IS NOT NULL AND market_state IS NOT NULL
    GROUP BY ALL
), spells AS (
    SELECT listing_id, market_state, min(event_timestamp) AS start_time, max(event_timestamp) AS last_time,
           count(*) AS num_instants
    FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY event_timestamp)
                - row_number() OVER (PARTITION BY listing_id, market_state ORDER BY event_timestamp) AS island
        FROM instants
    )
    GROUP BY listing_id, market_state, island
)
SELECT listing_id, start_time, market_state, last_time,
       lead(start_time) OVER (PARTITION BY listing_id ORDER BY start_time) AS end_time, num_instants
FROM spells
