-- Every time in the inputs with its nearest second, ties to the even one.
SELECT instant,
       whole + to_seconds(CASE WHEN fraction > 500000 OR (fraction = 500000 AND second(whole) % 2 = 1)
                               THEN 1 ELSE 0 END) AS time
FROM (
    SELECT instant, fraction, instant - to_microseconds(fraction) AS whole
    FROM (
        SELECT instant, microsecond(instant) % 1000000 AS fraction
        FROM (SELECT tradetime AS instant FROM executions UNION SELECT event_timestamp FROM marketdata)
    )
)
