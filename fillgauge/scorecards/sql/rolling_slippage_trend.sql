-- uses: scored_trades
SELECT *,
       (SELECT avg(slippage) FROM scored_trades t
        WHERE t.isin = d.isin AND t.venue = d.venue AND t.date BETWEEN d.date - 6 AND d.date) AS week_mean,
       mean_slippage - lag(mean_slippage) OVER (PARTITION BY isin, venue ORDER BY date) AS day_change
FROM (
    SELECT isin, venue, date, count(*) AS num_scored, avg(slippage) AS mean_slippage FROM scored_trades GROUP BY ALL
) d
