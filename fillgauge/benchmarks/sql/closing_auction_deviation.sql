-- uses: real_fills, quote_timeline
SELECT a.isin, a.venue, date, volume, auction_price, if(CAST(quote_time AS DATE) = date, mid, NULL) AS last_mid,
       10000 * (auction_price - last_mid) / last_mid AS deviation_bps
FROM (
    SELECT isin, venue, date, sum(abs(quantity))::BIGINT AS volume,
           sum(abs(quantity) * price) / sum(abs(quantity)) AS auction_price, min(tradetime) AS first_fill
    FROM real_fills
    WHERE phase = 'CLOSING_AUCTION' AND isin IS NOT NULL AND venue IS NOT NULL
    GROUP BY isin, venue, date
) a
ASOF LEFT JOIN quote_timeline q ON q.isin = a.isin AND q.venue = a.venue AND quote_time <= first_fill
