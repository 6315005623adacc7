-- Values are compared as text. Adding zero to a price turns -0.0 into 0.0.
WITH execution_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(isnan(price), NULL, price + 0.0) AS price) FROM executions)
), quote_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (if(isnan(best_bid_price), NULL, best_bid_price + 0.0) AS best_bid_price,
                          if(isnan(best_ask_price), NULL, best_ask_price + 0.0) AS best_ask_price)
        FROM marketdata
    )
), listing_text AS (
    SELECT COLUMNS(*)::VARCHAR FROM refdata
), cells AS (
    SELECT 'executions' AS table_name, *
    FROM execution_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'marketdata', * FROM quote_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'refdata', * FROM listing_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT 'executions' AS table_name, column_name FROM (DESCRIBE executions)
    UNION ALL
    SELECT 'marketdata', column_name FROM (DESCRIBE marketdata)
    UNION ALL
    SELECT 'refdata', column_name FROM (DESCRIBE refdata)
)
SELECT n.table_name, n.column_name, count(c.column_name) AS num_rows,
       count(c.column_name) - count(value) AS num_missing, count(DISTINCT value) AS num_distinct
FROM names n LEFT JOIN cells c ON c.table_name = n.table_name AND c.column_name = n.column_name
GROUP BY ALL
