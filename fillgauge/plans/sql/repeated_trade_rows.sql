SELECT *, count(*) AS num_copies
FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM executions)
GROUP BY ALL
HAVING count(*) > 1
