-- uses: continuous_trades, kept_buckets
SELECT isin_venue, count(*) AS num_trades,
       count(*) FILTER (gap_before > 1) AS num_far_previous,
       count(*) FILTER (gap_after > 1) AS num_far_next,
       max(greatest(gap_before, gap_after)) AS max_gap_seconds
FROM continuous_trades
JOIN (
    SELECT isin_venue, time,
           date_diff('second', lag(time) OVER w, time) AS gap_before,
           date_diff('second', time, lead(time) OVER w) AS gap_after
    FROM kept_buckets
    WINDOW w AS (PARTITION BY isin_venue ORDER BY time)
) USING (isin_venue, time)
GROUP BY isin_venue
