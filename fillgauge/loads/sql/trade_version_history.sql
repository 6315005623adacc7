-- uses: usable_corrections
WITH effective AS (
    SELECT *, correction_type = 'CANCEL' AS cancelled
    FROM usable_corrections
    QUALIFY count(*) FILTER (correction_type = 'CANCEL') OVER (
        PARTITION BY trade_id ORDER BY corrected_at, correction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
), versions AS (
    SELECT trade_id, correction_id, cancelled, corrected_at,
           CAST(row_number() OVER w AS INTEGER) AS version,
           last_value(if(cancelled, NULL, new_quantity) IGNORE NULLS) OVER w AS amended_quantity,
           last_value(if(cancelled, NULL, new_price) IGNORE NULLS) OVER w AS amended_price,
           lead(corrected_at) OVER w AS valid_to
    FROM effective
    WINDOW w AS (PARTITION BY trade_id ORDER BY corrected_at, correction_id)
)
SELECT trade_id, version, correction_id, coalesce(amended_quantity, quantity) AS quantity,
       coalesce(amended_price, price) AS price, cancelled, corrected_at AS valid_from, valid_to
FROM executions JOIN versions USING (trade_id)
UNION ALL
SELECT e.trade_id, 0, NULL, quantity, price, false, tradetime, v.corrected_at
FROM executions e LEFT JOIN versions v ON v.trade_id = e.trade_id AND v.version = 1
