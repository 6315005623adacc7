-- uses: best_bid_offer, probe_seconds
-- The quoted seconds that lie at most one second from a trade with the same key.
SELECT * FROM best_bid_offer JOIN probe_seconds USING (isin_venue, time)
