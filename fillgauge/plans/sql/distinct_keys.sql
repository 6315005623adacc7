-- uses: continuous_trades, continuous_quotes
SELECT isin_venue, 'executions' AS source FROM continuous_trades WHERE isin_venue IS NOT NULL
UNION
SELECT isin_venue, 'marketdata' FROM continuous_quotes WHERE isin_venue IS NOT NULL
