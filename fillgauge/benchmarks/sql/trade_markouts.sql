-- uses: priced_trades, quote_timeline
SELECT trade_id, isin, venue, tradetime,
       max(markout) FILTER (horizon = 1) AS markout_1s, max(markout) FILTER (horizon = 5) AS markout_5s,
       max(markout) FILTER (horizon = 60) AS markout_60s, max(markout) FILTER (horizon = 300) AS markout_300s
FROM (
    SELECT t.*,
           CASE WHEN quote_time >= tradetime - INTERVAL 60 SECOND
                THEN 10000 * sign(quantity) * (mid - price) / price END AS markout
    FROM (SELECT *, unnest([1, 5, 60, 300]) AS horizon FROM priced_trades) t
    ASOF LEFT JOIN quote_timeline q
      ON q.isin = t.isin AND q.venue = t.venue AND quote_time <= tradetime + to_seconds(horizon)
)
GROUP BY trade_row, trade_id, isin, venue, tradetime
