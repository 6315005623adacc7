-- uses: any_venue_scores, continuous_quotes
SELECT trade_id, isin, venue, tradetime, best_bid, best_ask, slippage
FROM any_venue_scores ANTI JOIN continuous_quotes USING (isin, venue)
WHERE isin IS NOT NULL AND venue IS NOT NULL
