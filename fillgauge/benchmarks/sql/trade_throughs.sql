-- uses: priced_trades, quote_timeline
WITH shown AS (
    SELECT t.*, q.venue AS better_venue, if(quantity > 0, ask, bid) AS better_price
    FROM priced_trades t
    JOIN quote_timeline q
      ON q.isin = t.isin AND q.venue <> t.venue AND quote_time BETWEEN tradetime - INTERVAL 1 SECOND AND tradetime
    QUALIFY row_number() OVER (PARTITION BY trade_row, q.venue ORDER BY quote_time DESC) = 1
)
SELECT trade_id, isin, venue, tradetime, price, better_venue, better_price,
       quantity * (price - better_price) AS missed_amount
FROM shown
QUALIFY row_number() OVER (PARTITION BY trade_row ORDER BY sign(quantity) * better_price, better_venue) = 1
    AND missed_amount > 0
