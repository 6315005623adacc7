-- uses: real_fills
SELECT *, row_number() OVER () AS trade_row
FROM real_fills
WHERE phase = 'CONTINUOUS_TRADING' AND isin IS NOT NULL AND venue IS NOT NULL
