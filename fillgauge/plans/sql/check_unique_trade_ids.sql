SELECT phase, count(*) AS num_rows, count(*) - count(DISTINCT [trade_id]) AS num_repeats, num_repeats = 0 AS passes
FROM executions
WHERE phase IS NOT NULL
GROUP BY phase
