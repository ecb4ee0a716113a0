-- uses: keyed_batches
SELECT batch_id, b.machine, b.product_date, b.in_feed_mc AS batch_infeed, t.in_feed_mc AS tracker_infeed,
       coalesce(sum(in_feed_seg), 0)::BIGINT AS segment_infeed,
       coalesce(sum(in_feed_seg) FILTER (ended_by = 'POWERCUT'), 0)::BIGINT AS powercut_infeed,
       string_agg(ended_by, ',' ORDER BY segment_no NULLS FIRST, segment_id) AS segment_kinds,
       bool_or(ended_by = 'POWERCUT') AS has_powercut
FROM keyed_batches b
JOIN tracker_records t USING (run_key)
LEFT JOIN segment_records USING (batch_id)
GROUP BY ALL
