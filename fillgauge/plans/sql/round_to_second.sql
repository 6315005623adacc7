-- uses: nearest_seconds
SELECT listing_id, event_timestamp, time FROM marketdata LEFT JOIN nearest_seconds ON instant = event_timestamp
