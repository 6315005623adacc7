-- uses: continuous_trades, continuous_quotes, matched_keys
SELECT count(DISTINCT trade_id) AS num_executions,
       count(DISTINCT venue) AS num_venues,
       (SELECT count(*) FROM continuous_trades) AS num_continuous,
       (SELECT count(*) FROM matched_keys) AS matched_keys,
       (SELECT count(DISTINCT isin_venue) FROM continuous_quotes) AS quoted_keys
FROM executions
