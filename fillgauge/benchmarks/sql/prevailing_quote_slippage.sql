-- uses: continuous_trades, quote_timeline
SELECT trade_id, isin, venue, tradetime, if(fresh, quote_time, NULL) AS quote_time,
       if(fresh, bid, NULL) AS best_bid, if(fresh, ask, NULL) AS best_ask,
       if(fresh AND isfinite(ratio), ratio, NULL) AS slippage
FROM (
    SELECT t.*, quote_time, bid, ask, quote_time >= tradetime - INTERVAL 60 SECOND AS fresh,
           if(side = 2, price - bid, ask - price) / nullif(ask - bid, 0) AS ratio
    FROM continuous_trades t
    ASOF LEFT JOIN quote_timeline q ON q.isin = t.isin AND q.venue = t.venue AND quote_time <= tradetime
)
