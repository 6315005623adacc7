-- uses: priced_trades, quote_timeline
WITH shifted AS (
    SELECT *, tradetime + to_milliseconds(offset_ms) AS instant
    FROM (SELECT *, unnest(range(-1000, 1001, 250))::INT AS offset_ms FROM priced_trades)
), counts AS (
    SELECT t.venue, offset_ms,
           count(*) FILTER (quote_time >= instant - INTERVAL 60 SECOND) AS num_matched,
           count(*) FILTER (quote_time >= instant - INTERVAL 60 SECOND AND price BETWEEN bid AND ask) AS num_inside
    FROM shifted t
    ASOF LEFT JOIN quote_timeline q ON q.isin = t.isin AND q.venue = t.venue AND quote_time <= instant
    GROUP BY t.venue, offset_ms
)
SELECT *, row_number() OVER (PARTITION BY venue ORDER BY num_inside DESC, abs(offset_ms), offset_ms) = 1 AS is_best
FROM counts
