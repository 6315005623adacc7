SELECT 'quotes' AS lookup, isin, id, currency, primary_ticker, NULL AS primary_mic FROM refdata
UNION ALL
SELECT 'trades', isin, NULL, NULL, primary_ticker, primary_mic FROM refdata
