-- uses: trade_scores, second_book
WITH measured AS (
    SELECT t.isin, t.venue, date, abs(quantity) AS shares, price,
           (t.best_bid + t.best_ask) / 2 AS mid, (n.best_bid + n.best_ask) / 2 AS next_mid,
           20000 * sign(quantity) * (price - mid) / nullif(mid, 0) AS effective,
           20000 * sign(quantity) * (next_mid - mid) / nullif(mid, 0) AS impact
    FROM trade_scores t
    JOIN second_book n ON n.isin = t.isin AND n.venue = t.venue AND n.time = t.time + INTERVAL 1 SECOND
)
SELECT isin, venue, date, count(*) AS num_trades,
       sum(shares * effective) / sum(shares) AS effective_bps,
       sum(shares * impact) / sum(shares) AS impact_bps,
       sum(shares * (effective - impact)) / sum(shares) AS realised_bps
FROM measured
WHERE shares > 0 AND isfinite(price) AND isfinite(mid) AND isfinite(next_mid) AND least(price, mid, next_mid) > 0
GROUP BY isin, venue, date
