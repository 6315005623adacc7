-- uses: listed_trades, continuous_quotes
WITH buckets AS (
    SELECT CAST(event_timestamp AS DATE) AS date, isin_venue, time, max(bid) AS best_bid, min(ask) AS best_ask
    FROM continuous_quotes
    GROUP BY ALL
), context AS (
    SELECT *,
           lag(best_bid) OVER w AS best_bid_min_1s, lead(best_bid) OVER w AS best_bid_1s,
           lag(best_ask) OVER w AS best_ask_min_1s, lead(best_ask) OVER w AS best_ask_1s
    FROM buckets b
    SEMI JOIN listed_trades t
      ON t.date = b.date AND t.isin_venue = b.isin_venue AND abs(epoch_us(t.time) - epoch_us(b.time)) <= 1000000
    WINDOW w AS (PARTITION BY date, isin_venue ORDER BY time)
), joined AS (
    SELECT *, (best_bid + best_ask) / 2 AS mid_price,
           (best_bid_min_1s + best_ask_min_1s) / 2 AS mid_price_min_1s,
           (best_bid_1s + best_ask_1s) / 2 AS mid_price_1s
    FROM (SELECT * FROM listed_trades SEMI JOIN buckets USING (date, isin_venue))
    LEFT JOIN context USING (date, isin_venue, time)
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
