-- uses: kept_buckets
SELECT b.*, p.best_bid AS best_bid_min_1s, n.best_bid AS best_bid_1s,
       p.best_ask AS best_ask_min_1s, n.best_ask AS best_ask_1s
FROM kept_buckets b
LEFT JOIN kept_buckets p ON p.isin_venue = b.isin_venue AND p.time = b.time - INTERVAL 1 SECOND
LEFT JOIN kept_buckets n ON n.isin_venue = b.isin_venue AND n.time = b.time + INTERVAL 1 SECOND
