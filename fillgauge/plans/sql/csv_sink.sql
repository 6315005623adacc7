-- CSV has one spelling for empty and missing text.
SELECT * REPLACE (nullif(isin, '') AS isin, nullif(venue, '') AS venue, nullif(phase, '') AS phase,
                  nullif(remark, '') AS remark)
FROM executions
