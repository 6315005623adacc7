-- uses: continuous_trades, continuous_quotes
SELECT isin_venue, coalesce(t.n, 0) AS num_trades, coalesce(q.n, 0) AS num_quotes,
       CASE WHEN q.n IS NULL THEN 'traded_only' WHEN t.n IS NULL THEN 'quoted_only' ELSE 'matched' END AS coverage
FROM (SELECT isin_venue, count(*) AS n FROM continuous_trades GROUP BY isin_venue) t
FULL JOIN (SELECT isin_venue, count(*) AS n FROM continuous_quotes GROUP BY isin_venue) q USING (isin_venue)
WHERE isin_venue IS NOT NULL
