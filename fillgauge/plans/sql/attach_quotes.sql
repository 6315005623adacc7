-- uses: continuous_trades, quote_context
SELECT trade_id, isin, venue, tradetime, c.* EXCLUDE (isin_venue, time)
FROM continuous_trades t LEFT JOIN quote_context c ON c.isin_venue = t.isin_venue AND c.time = t.time
