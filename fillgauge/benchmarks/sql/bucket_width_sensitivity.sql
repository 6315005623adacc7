-- uses: continuous_trades, continuous_quotes, nearest_seconds
WITH buckets AS (
    SELECT instant, width_ms, width_ms * 1000::BIGINT AS step,
           (epoch_us(instant) % step + step) % step AS past,
           (epoch_us(instant) - past) // step AS below,
           below + if(2 * past > step OR (2 * past = step AND below % 2 <> 0), 1, 0) AS bucket
    FROM (SELECT instant, unnest([100, 1000, 5000, 60000]) AS width_ms FROM nearest_seconds)
), book AS (
    SELECT isin, venue, width_ms, bucket, max(bid) AS bid, min(ask) AS ask
    FROM continuous_quotes JOIN buckets ON instant = event_timestamp
    GROUP BY isin, venue, width_ms, bucket
), matched AS (
    SELECT width_ms, venue, bid, ask, if(side = 2, price - bid, ask - price) / nullif(ask - bid, 0) AS ratio
    FROM continuous_trades JOIN buckets ON instant = tradetime JOIN book USING (isin, venue, width_ms, bucket)
    WHERE bid IS NOT NULL AND ask IS NOT NULL
)
SELECT width_ms, venue, count(*) AS num_matched, count(*) FILTER (bid > ask) AS num_crossed,
       count(*) FILTER (isfinite(ratio)) AS num_scored, median(ratio) FILTER (isfinite(ratio)) AS median_slippage
FROM matched
GROUP BY width_ms, venue
