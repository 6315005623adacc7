SELECT count(DISTINCT venue) AS num_venues FROM executions
