-- uses: executions_by_venue_date
SELECT *,
       (SELECT count(DISTINCT trade_id) FROM executions) AS num_executions,
       (SELECT count(DISTINCT venue) FROM executions) AS num_venues
FROM executions_by_venue_date
ORDER BY venue, date
