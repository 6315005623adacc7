-- uses: scored_trades, quote_timeline
SELECT venue, date, count(*) AS num_compared, count(*) FILTER ((rounded > 0) <> (prevailing > 0)) AS num_reversed,
       avg(rounded) AS mean_rounded, avg(prevailing) AS mean_prevailing, avg(rounded - prevailing) AS bias
FROM (
    SELECT t.venue, date, greatest(-1, least(2, slippage)) AS rounded,
           greatest(-1, least(2, if(side = 2, price - bid, ask - price) / (ask - bid))) AS prevailing
    FROM scored_trades t
    ASOF JOIN quote_timeline q ON q.isin = t.isin AND q.venue = t.venue AND quote_time <= tradetime
    WHERE best_ask > best_bid AND ask > bid AND quote_time >= tradetime - INTERVAL 60 SECOND
)
GROUP BY venue, date
