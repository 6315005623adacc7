-- uses: continuous_trades, second_book
WITH moves AS (
    SELECT isin, venue, sqrt(abs(quantity)) AS x, sign(quantity) AS direction,
           (SELECT (best_bid + best_ask) / 2 FROM second_book b
            WHERE b.isin = t.isin AND b.venue = t.venue AND b.time = t.time - INTERVAL 1 SECOND) AS mid_before,
           (SELECT (best_bid + best_ask) / 2 FROM second_book b
            WHERE b.isin = t.isin AND b.venue = t.venue AND b.time = t.time + INTERVAL 1 SECOND) AS mid_after
    FROM continuous_trades t
)
SELECT isin, venue, count(*) AS num_trades, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM (SELECT *, 10000 * direction * (mid_after - mid_before) / nullif(mid_before, 0) AS y FROM moves)
WHERE x > 0 AND isfinite(mid_before) AND isfinite(mid_after) AND mid_before > 0 AND mid_after > 0
GROUP BY isin, venue
HAVING count(*) >= 10 AND min(x) < max(x)
