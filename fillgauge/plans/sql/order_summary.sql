-- uses: executions_by_venue_date
SELECT * FROM executions_by_venue_date ORDER BY venue, date
