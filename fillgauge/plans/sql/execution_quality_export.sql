-- uses: execution_quality_report
-- CSV has one spelling for empty and missing text.
SELECT * REPLACE (nullif(isin, '') AS isin, nullif(venue, '') AS venue, nullif(remark, '') AS remark,
                  nullif(primary_ticker, '') AS primary_ticker, nullif(primary_mic, '') AS primary_mic)
FROM execution_quality_report
