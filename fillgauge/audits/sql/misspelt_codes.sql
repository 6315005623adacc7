WITH codes AS (
    SELECT 'executions' AS table_name, unnest(['isin', 'venue', 'phase']) AS column_name,
           unnest([isin, venue, phase]) AS code
    FROM executions
    UNION ALL
    SELECT 'marketdata', unnest(['primary_mic', 'market_state']), unnest([primary_mic, market_state]) FROM marketdata
    UNION ALL
    SELECT 'refdata', unnest(['isin', 'primary_mic', 'currency']), unnest([isin, primary_mic, currency]) FROM refdata
    UNION ALL
    SELECT 'parent_orders', unnest(['isin', 'venue', 'strategy']), unnest([isin, venue, strategy]) FROM parent_orders
    UNION ALL
    SELECT 'trade_corrections', 'correction_type', correction_type FROM trade_corrections
), spellings AS (
    SELECT table_name, column_name, code, upper(trim(code, ' ')) AS clean_code, count(*) AS num_rows
    FROM codes
    GROUP BY ALL
)
SELECT s.*, coalesce(c.num_rows, 0) AS num_clean_rows
FROM spellings s
LEFT JOIN spellings c ON c.table_name = s.table_name AND c.column_name = s.column_name AND c.code = s.clean_code
WHERE s.code <> s.clean_code
