-- uses: continuous_trades, matched_keys
SELECT * FROM continuous_trades SEMI JOIN matched_keys USING (isin_venue)
