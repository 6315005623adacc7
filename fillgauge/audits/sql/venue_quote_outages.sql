WITH gaps AS (
    SELECT primary_mic, event_timestamp AS gap_start,
           lead(event_timestamp) OVER (
               PARTITION BY primary_mic, CAST(event_timestamp AS DATE) ORDER BY event_timestamp
           ) AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds
    FROM marketdata
    WHERE primary_mic IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT *,
       (SELECT count(*) FROM executions
        WHERE venue = primary_mic AND gap_start < tradetime AND tradetime < gap_end) AS num_trades
FROM gaps
WHERE gap_seconds > 300
