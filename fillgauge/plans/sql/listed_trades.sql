-- uses: continuous_trades
-- The continuous trades, once per listing row of their instrument.
SELECT t.* EXCLUDE (time, isin_venue), r.primary_ticker, r.primary_mic, t.time, t.isin_venue
FROM continuous_trades t
LEFT JOIN refdata r ON r.isin IS NOT DISTINCT FROM t.isin
