SELECT 'executions' AS source, min(tradetime) AS first_time, max(tradetime) AS last_time,
       count(*) - count(tradetime) AS num_untimed
FROM executions
UNION ALL
SELECT 'marketdata', min(event_timestamp), max(event_timestamp), count(*) - count(event_timestamp)
FROM marketdata
