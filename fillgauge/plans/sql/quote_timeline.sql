-- uses: sound_venue_quotes
-- The one sound quote that stands after each instant, per instrument and venue.
SELECT DISTINCT ON (isin, venue, event_timestamp) isin, venue, event_timestamp AS quote_time, bid, ask, mid
FROM sound_venue_quotes
WHERE venue IS NOT NULL
ORDER BY recency DESC
