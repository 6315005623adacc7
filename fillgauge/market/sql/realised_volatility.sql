-- uses: five_minute_returns
SELECT listing_id, date, count(*) AS num_returns, sqrt(sum(bar_return * bar_return)) AS volatility,
       max(abs(bar_return)) AS largest_move
FROM five_minute_returns
GROUP BY listing_id, date
