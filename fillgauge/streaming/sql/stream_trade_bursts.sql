-- uses: priced_trades
WITH marked AS (
    SELECT *,
           tradetime > lag(tradetime) OVER (PARTITION BY isin, venue ORDER BY tradetime) + INTERVAL 30 SECOND AS opens
    FROM priced_trades
)
SELECT isin, venue, min(tradetime) AS start_time, max(tradetime) AS end_time, count(*) AS num_trades,
       sum(quantity)::BIGINT AS net_quantity, sum(abs(quantity) * price) / sum(abs(quantity)) AS average_price
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY isin, venue ORDER BY tradetime) AS burst FROM marked)
GROUP BY isin, venue, burst
