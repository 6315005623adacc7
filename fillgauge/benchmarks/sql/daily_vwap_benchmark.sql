-- uses: priced_trades
SELECT *, if(side = 2, -1, 1) * 10000 * (average_price - day_vwap) / day_vwap AS cost_bps
FROM (
    SELECT isin, date, venue, if(quantity < 0, 2, 1) AS side, sum(abs(quantity))::BIGINT AS volume,
           sum(abs(quantity) * price) / sum(abs(quantity)) AS average_price
    FROM priced_trades
    GROUP BY isin, date, venue, side
)
JOIN (
    SELECT isin, date, sum(abs(quantity) * price) / sum(abs(quantity)) AS day_vwap
    FROM priced_trades
    GROUP BY isin, date
) USING (isin, date)
