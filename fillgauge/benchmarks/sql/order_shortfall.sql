-- uses: fills_per_order, quote_timeline
SELECT o.order_id, if(CAST(quote_time AS DATE) = CAST(arrival_time AS DATE), mid, NULL) AS arrival_mid,
       coalesce(f.filled_quantity, 0) AS filled_quantity,
       coalesce(f.filled_quantity, 0) / abs(order_quantity) AS fill_rate, average_price,
       10000 * sign(order_quantity) * (average_price - arrival_mid) / arrival_mid AS shortfall_bps
FROM parent_orders o
ASOF LEFT JOIN quote_timeline q ON q.isin = o.isin AND q.venue = o.venue AND quote_time <= arrival_time
LEFT JOIN fills_per_order f ON f.order_id = o.order_id
WHERE order_quantity <> 0
