-- uses: net_corrections
SELECT e.* REPLACE (coalesce(new_quantity, quantity) AS quantity, coalesce(new_price, price) AS price),
       coalesce(num_amendments, 0) AS num_amendments
FROM executions e LEFT JOIN net_corrections c ON c.trade_id = e.trade_id
WHERE cancelled IS NOT TRUE
