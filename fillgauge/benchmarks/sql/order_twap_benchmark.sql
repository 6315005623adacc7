-- uses: fills_per_order, quote_timeline
WITH steps AS (
    SELECT *, lead(quote_time, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY isin, venue ORDER BY quote_time) AS until
    FROM quote_timeline
), overlaps_with_orders AS (
    SELECT order_id, order_quantity, average_price, mid,
           epoch_us(least(until, last_fill_time)) - epoch_us(greatest(quote_time, arrival_time)) AS micros
    FROM parent_orders o
    JOIN fills_per_order USING (order_id)
    LEFT JOIN steps s ON s.isin = o.isin AND s.venue = o.venue AND quote_time < last_fill_time AND until > arrival_time
    WHERE last_fill_time > arrival_time
)
SELECT order_id, average_price, sum(mid * micros) / sum(micros) AS twap,
       if(order_quantity < 0, -1, 1) * 10000 * (average_price - twap) / twap AS cost_bps
FROM overlaps_with_orders
GROUP BY order_id, order_quantity, average_price
