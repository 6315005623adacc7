-- uses: sound_quotes, listed_instruments
SELECT q.*, l.isin, q.primary_mic AS venue
FROM sound_quotes q JOIN listed_instruments l ON l.id = q.listing_id
