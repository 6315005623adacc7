-- uses: execution_quality_report
SELECT * FROM execution_quality_report ORDER BY isin_venue, tradetime NULLS FIRST, trade_id NULLS FIRST
