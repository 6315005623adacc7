-- uses: continuous_trades
SELECT DISTINCT isin_venue, unnest([time - INTERVAL 1 SECOND, time, time + INTERVAL 1 SECOND]) AS time
FROM continuous_trades t
WHERE isin_venue IS NOT NULL AND t.time IS NOT NULL
