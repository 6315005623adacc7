-- uses: scored_trades, slippage_percentiles
SELECT trade_id, isin, venue, tradetime, slippage, p25 AS q1, p75 AS q3
FROM scored_trades JOIN slippage_percentiles USING (isin, venue)
WHERE num_scored >= 20
  AND slippage NOT BETWEEN p25 - 1.5 * (p75 - p25) - 0.000001 AND p75 + 1.5 * (p75 - p25) + 0.000001
