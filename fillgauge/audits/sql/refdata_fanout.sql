WITH variants AS (
    SELECT *, count(*) AS copies FROM refdata GROUP BY ALL
)
SELECT *, num_affected * (num_listings - 1) AS num_extra_rows
FROM (
    SELECT 'isin' AS lookup, isin, NULL::BIGINT AS id, sum(copies)::BIGINT AS num_listings, count(*) AS num_variants,
           (SELECT count(*) FROM executions e
            WHERE phase = 'CONTINUOUS_TRADING' AND e.isin IS NOT DISTINCT FROM v.isin) AS num_affected
    FROM variants v
    GROUP BY isin
    UNION ALL
    SELECT 'id', NULL, id, sum(copies)::BIGINT, count(*),
           (SELECT count(*) FROM marketdata
            WHERE market_state = 'CONTINUOUS_TRADING' AND listing_id IS NOT DISTINCT FROM v.id)
    FROM variants v
    GROUP BY id
)
WHERE num_listings > 1
