WITH placed AS (
    SELECT listing_id, CAST(event_timestamp AS DATE) AS date, event_timestamp, primary_mic, market_state,
           if(isnan(best_bid_price), NULL, best_bid_price) AS bid,
           if(isnan(best_ask_price), NULL, best_ask_price) AS ask
    FROM marketdata
    WHERE listing_id IS NOT NULL AND event_timestamp IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER w AS place,
           row_number() OVER w = 1
               OR primary_mic IS DISTINCT FROM lag(primary_mic) OVER w
               OR market_state IS DISTINCT FROM lag(market_state) OVER w
               OR bid IS DISTINCT FROM lag(bid) OVER w
               OR ask IS DISTINCT FROM lag(ask) OVER w AS starts_run
    FROM placed
    WINDOW w AS (
        PARTITION BY listing_id, date
        ORDER BY event_timestamp, primary_mic NULLS FIRST, market_state NULLS FIRST, bid NULLS FIRST, ask NULLS FIRST
    )
)
SELECT listing_id, date, run_number, primary_mic, market_state, bid AS best_bid_price, ask AS best_ask_price,
       min(event_timestamp) AS first_time, max(event_timestamp) AS last_time, count(*) AS num_quotes
FROM (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY listing_id, date ORDER BY place) AS run_number FROM marked
)
GROUP BY ALL
