WITH quotes AS (
    SELECT * EXCLUDE (best_bid_price, best_ask_price),
           if(isnan(best_bid_price), NULL, best_bid_price) AS bid,
           if(isnan(best_ask_price), NULL, best_ask_price) AS ask,
           CASE WHEN bid IS NULL OR ask IS NULL THEN 'missing_side'
                WHEN isinf(bid) OR isinf(ask) OR bid <= 0 OR ask <= 0 THEN 'bad_price'
                WHEN bid = ask THEN 'locked'
                WHEN bid > ask THEN 'crossed' END AS fault
    FROM marketdata
    WHERE market_state = 'CONTINUOUS_TRADING'
)
SELECT listing_id, CAST(event_timestamp AS DATE) AS date, count(*) AS num_quotes,
       count(*) - count(DISTINCT (primary_mic, event_timestamp, bid, ask, best_bid_size, best_ask_size)) AS num_repeats,
       count(*) FILTER (fault = 'missing_side') AS num_missing_side,
       count(*) FILTER (fault = 'bad_price') AS num_bad_price,
       count(*) FILTER (fault = 'locked') AS num_locked,
       count(*) FILTER (fault = 'crossed') AS num_crossed
FROM quotes
GROUP BY ALL
