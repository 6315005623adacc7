-- uses: priced_trades, sound_venue_quotes
SELECT trade_id, t.isin, t.venue, tradetime,
       count(*) FILTER (event_timestamp <= tradetime) AS quotes_before,
       count(*) FILTER (event_timestamp > tradetime) AS quotes_after,
       min(bid) AS lowest_bid, max(ask) AS highest_ask, price < min(bid) OR price > max(ask) AS outside_range
FROM priced_trades t
LEFT JOIN sound_venue_quotes q
  ON q.isin = t.isin AND q.venue = t.venue
 AND event_timestamp BETWEEN tradetime - INTERVAL 5 SECOND AND tradetime + INTERVAL 5 SECOND
GROUP BY trade_row, trade_id, t.isin, t.venue, tradetime, price
