-- uses: sound_quotes
-- The listings that get a liquidity tier, with the two measures that decide it.
SELECT listing_id, count(*) AS num_quotes, median(spread_bps) AS median_spread_bps
FROM sound_quotes
GROUP BY listing_id
HAVING num_quotes >= 10
