-- uses: trade_scores
WITH trades AS (
    SELECT *, price - (best_bid + best_ask) / 2 AS from_mid
    FROM trade_scores
    WHERE isin IS NOT NULL AND venue IS NOT NULL AND tradetime IS NOT NULL AND quantity <> 0 AND isfinite(price)
), directed AS (
    SELECT venue, date, quantity,
           sign(if(isfinite(from_mid) AND abs(from_mid) > 1e-9, from_mid, price - (
               SELECT e.price FROM trades e
               WHERE e.isin = t.isin AND e.venue = t.venue AND e.date = t.date
                 AND e.tradetime < t.tradetime AND e.price <> t.price
               ORDER BY e.tradetime DESC, e.price DESC
               LIMIT 1
           ))) AS direction
    FROM trades t
)
SELECT venue, date, count(*) FILTER (direction = sign(quantity)) AS num_taking,
       count(*) FILTER (direction = -sign(quantity)) AS num_providing,
       count(*) FILTER (direction IS NULL) AS num_unknown
FROM directed
GROUP BY venue, date
