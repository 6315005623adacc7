-- uses: typed_messages
SELECT venue, CAST(tradetime AS DATE) AS date, count(*) AS num_messages, count(*) FILTER (delay > 60000) AS num_late,
       quantile_cont(delay, 0.5) AS median_ms, quantile_cont(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM (SELECT *, (epoch_us(received_at) - epoch_us(tradetime)) / 1000 AS delay FROM typed_messages)
WHERE tradetime IS NOT NULL
GROUP BY ALL
