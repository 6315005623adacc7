-- uses: kept_buckets
SELECT *,
       nullif((best_bid + best_ask) / 2, 'NaN'::DOUBLE) AS mid_price,
       nullif((best_bid_min_1s + best_ask_min_1s) / 2, 'NaN'::DOUBLE) AS mid_price_min_1s,
       nullif((best_bid_1s + best_ask_1s) / 2, 'NaN'::DOUBLE) AS mid_price_1s
FROM (
    SELECT *,
           lag(best_bid) OVER w AS best_bid_min_1s, lead(best_bid) OVER w AS best_bid_1s,
           lag(best_ask) OVER w AS best_ask_min_1s, lead(best_ask) OVER w AS best_ask_1s
    FROM kept_buckets
    WINDOW w AS (PARTITION BY isin_venue ORDER BY time)
)
