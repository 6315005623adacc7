SELECT phase, count(*) AS num_rows, count(*) - count(DISTINCT e) AS num_repeats, num_repeats = 0 AS passes
FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM executions) e
WHERE phase IS NOT NULL
GROUP BY phase
