-- uses: trade_scores, second_book
SELECT venue, date, outcome, count(*) AS num_trades
FROM (
    SELECT venue, CAST(tradetime AS DATE) AS date, 'other_phase' AS outcome
    FROM executions
    WHERE phase IS DISTINCT FROM 'CONTINUOUS_TRADING'
    UNION ALL
    SELECT venue, date,
           CASE WHEN isin IS NULL OR venue IS NULL THEN 'no_key'
                WHEN NOT EXISTS (FROM refdata r WHERE r.isin = t.isin) THEN 'unknown_isin'
                WHEN NOT EXISTS (FROM second_book b WHERE b.isin = t.isin AND b.venue = t.venue) THEN 'never_quoted'
                WHEN tradetime IS NULL THEN 'no_time'
                WHEN NOT EXISTS (FROM second_book b WHERE b.isin = t.isin AND b.venue = t.venue AND b.time = t.time)
                    THEN 'no_quote_in_second'
                WHEN slippage IS NULL THEN 'not_scored'
                ELSE 'scored' END
    FROM trade_scores t
)
GROUP BY ALL
