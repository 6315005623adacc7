SELECT source, phase, trade_id, count(*) AS num_rows, phase = 'CONTINUOUS_TRADING' AS blocks_default_run
FROM (
    SELECT 'executions' AS source, phase, trade_id FROM executions
    UNION ALL
    SELECT 'execution_feed', phase, trade_id FROM execution_feed
)
WHERE phase IS NOT NULL
GROUP BY source, phase, trade_id
HAVING count(*) > 1
