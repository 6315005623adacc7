-- uses: usable_corrections
SELECT trade_id,
       bool_or(correction_type = 'CANCEL') AS cancelled,
       count(*) FILTER (correction_type = 'AMEND') AS num_amendments,
       last(new_quantity ORDER BY corrected_at, correction_id) FILTER (new_quantity IS NOT NULL) AS new_quantity,
       last(new_price ORDER BY corrected_at, correction_id) FILTER (new_price IS NOT NULL) AS new_price
FROM usable_corrections
GROUP BY trade_id
