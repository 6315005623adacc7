-- uses: scored_trades
SELECT venue, (1 + 10 * smaller // trades)::INT AS decile, count(*) AS num_scored, avg(slippage) AS mean_slippage,
       count(*) FILTER (slippage > 0) / count(*) AS improved_share
FROM (
    SELECT *, rank() OVER (PARTITION BY isin ORDER BY abs(quantity)) - 1 AS smaller,
           count(*) OVER (PARTITION BY isin) AS trades
    FROM scored_trades
    WHERE quantity <> 0
)
GROUP BY venue, decile
