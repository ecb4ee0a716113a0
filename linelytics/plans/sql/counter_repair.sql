-- uses: keyed_batches, segment_cleanup
WITH left_over AS (
    SELECT batch_id, count(*) FILTER (removed) AS removed_segments,
           coalesce(sum(in_feed_seg) FILTER (NOT removed), 0)::BIGINT AS infeed,
           coalesce(sum(out_feed_seg) FILTER (NOT removed), 0)::BIGINT AS outfeed
    FROM segment_cleanup
    GROUP BY batch_id
)
SELECT batch_id, run_key, removed_segments,
       b.in_feed_mc AS old_in_feed, t.in_feed_mc + infeed AS new_in_feed,
       b.out_feed_mc AS old_out_feed, t.out_feed_mc + outfeed AS new_out_feed
FROM keyed_batches b
JOIN tracker_records t USING (run_key)
JOIN left_over USING (batch_id)
WHERE removed_segments > 0
