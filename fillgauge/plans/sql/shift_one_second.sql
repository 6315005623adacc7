-- uses: distinct_trade_seconds
SELECT *, time - INTERVAL 1 SECOND AS second_before, time + INTERVAL 1 SECOND AS second_after
FROM distinct_trade_seconds
