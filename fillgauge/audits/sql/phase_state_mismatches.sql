-- uses: listed_instruments
SELECT trade_id, e.isin, e.venue, tradetime, phase, market_state, quote_time
FROM executions e
ASOF JOIN (
    SELECT isin, primary_mic AS venue, event_timestamp AS quote_time, min(market_state) AS market_state
    FROM marketdata JOIN listed_instruments ON id = listing_id
    WHERE market_state IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
) q ON q.isin = e.isin AND q.venue = e.venue AND quote_time <= tradetime
WHERE CAST(quote_time AS DATE) = CAST(tradetime AS DATE)
  AND (phase = 'CONTINUOUS_TRADING') <> (market_state = 'CONTINUOUS_TRADING')
