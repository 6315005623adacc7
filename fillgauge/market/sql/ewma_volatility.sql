-- uses: five_minute_returns
SELECT listing_id, bar_start, bar_return,
       sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS volatility
FROM (
    SELECT *, list(bar_return * bar_return) OVER (PARTITION BY listing_id ORDER BY bar_start) AS squares
    FROM five_minute_returns
)
