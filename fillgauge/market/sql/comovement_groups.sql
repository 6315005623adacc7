-- uses: sound_quotes, return_correlations
WITH RECURSIVE links AS (
    SELECT unnest([listing_a, listing_b]) AS one, unnest([listing_b, listing_a]) AS other
    FROM return_correlations
    WHERE correlation >= 0.8
), reachable AS (
    SELECT DISTINCT listing_id, listing_id AS peer FROM sound_quotes
    UNION
    SELECT listing_id, other FROM reachable JOIN links ON one = peer
)
SELECT listing_id, min(peer) AS group_id, count(*) OVER (PARTITION BY min(peer)) AS group_size
FROM reachable
GROUP BY listing_id
