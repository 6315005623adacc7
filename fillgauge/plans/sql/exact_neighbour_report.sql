-- uses: listed_trades, continuous_quotes, exact_neighbour_quotes
WITH joined AS (
    SELECT *, (best_bid + best_ask) / 2 AS mid_price,
           (best_bid_min_1s + best_ask_min_1s) / 2 AS mid_price_min_1s,
           (best_bid_1s + best_ask_1s) / 2 AS mid_price_1s
    FROM listed_trades LEFT JOIN exact_neighbour_quotes USING (isin_venue, time)
    WHERE isin_venue IN (SELECT isin_venue FROM continuous_quotes)
), scored AS (
    SELECT * EXCLUDE (gain),
           CASE WHEN best_ask - best_bid <> 0 THEN gain / (best_ask - best_bid)
                WHEN best_ask - best_bid = 0 AND gain < 0 THEN '-Infinity'::DOUBLE END AS slippage
    FROM (SELECT *, CASE WHEN side = 2 THEN price - best_bid ELSE best_ask - price END AS gain FROM joined)
)
SELECT trade_id, isin, venue, tradetime, phase, quantity,
       if(isfinite(price) OR price < 0, price, NULL) AS price,
       order_id, remark, date, side, primary_ticker, primary_mic, time, isin_venue,
       nullif(nullif(COLUMNS('^(best_.*|mid_.*|slippage)$'), 'NaN'::DOUBLE), 'Infinity'::DOUBLE) AS "\1"
FROM scored
