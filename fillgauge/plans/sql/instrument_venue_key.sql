-- uses: continuous_trades
SELECT trade_id, isin, venue, isin_venue FROM continuous_trades
