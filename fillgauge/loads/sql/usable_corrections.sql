SELECT DISTINCT correction_id, trade_id, correction_type, corrected_at, new_quantity, new_price
FROM trade_corrections
WHERE correction_type IN ('AMEND', 'CANCEL') AND trade_id IS NOT NULL
