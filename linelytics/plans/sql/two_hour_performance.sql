-- uses: machine_state_load, update_pairs
WITH contributions AS (
    SELECT machine, time_bucket(INTERVAL 2 HOUR, ts) AS window_start, 0 AS briks, 0 AS micros
    FROM machine_state_load
    UNION ALL
    SELECT machine, time_bucket(INTERVAL 2 HOUR, ts), outfeed - earlier.outfeed, 0
    FROM update_pairs
    WHERE earlier.step = 11 AND outfeed > earlier.outfeed
    UNION ALL
    SELECT machine, opens, 0, epoch_us(least(ts, opens + INTERVAL 2 HOUR)) - epoch_us(greatest(since, opens))
    FROM (
        SELECT machine, ts, earlier.ts AS since,
               unnest(generate_series(time_bucket(INTERVAL 2 HOUR, earlier.ts), ts, INTERVAL 2 HOUR)) AS opens
        FROM update_pairs
        WHERE earlier.step = 11
    )
)
SELECT machine, window_start, sum(briks)::BIGINT AS briks, sum(micros) / 60e6 AS fill_minutes,
       sum(briks) / 48000 AS efficiency
FROM contributions
GROUP BY ALL
