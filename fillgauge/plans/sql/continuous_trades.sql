-- uses: nearest_seconds
-- The continuous executions with their date, side, second and matching key.
SELECT e.*,
       CAST(tradetime AS DATE) AS date,
       CASE WHEN quantity < 0 THEN 2 ELSE 1 END AS side,
       s.time,
       isin || '_' || venue AS isin_venue
FROM executions e
LEFT JOIN nearest_seconds s ON s.instant = e.tradetime
WHERE phase = 'CONTINUOUS_TRADING'
