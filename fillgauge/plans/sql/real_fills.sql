-- Executions of any phase that moved shares at a known time for a finite, positive price.
SELECT *, CAST(tradetime AS DATE) AS date
FROM executions
WHERE tradetime IS NOT NULL AND quantity <> 0 AND isfinite(price) AND price > 0
