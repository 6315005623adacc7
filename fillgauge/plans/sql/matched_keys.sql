-- uses: continuous_trades, continuous_quotes
SELECT isin_venue FROM continuous_trades WHERE isin_venue IS NOT NULL
INTERSECT
SELECT isin_venue FROM continuous_quotes
