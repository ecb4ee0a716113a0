-- uses: production_runs_mart, counter_repair
WITH booked AS (
    SELECT batch_id, count(*) FILTER (removed) AS removed, sum(in_feed_seg)::BIGINT AS all_infeed,
           sum(in_feed_seg) FILTER (NOT removed)::BIGINT AS kept_infeed
    FROM segment_cleanup
    GROUP BY batch_id
), corrected AS (
    SELECT m.* EXCLUDE (in_feed_mc, out_feed_mc), m.in_feed_mc AS stored_infeed, t.in_feed_mc AS tracked_infeed,
           r.batch_id IS NOT NULL AS repaired, b.* EXCLUDE (batch_id),
           if(repaired, new_in_feed, m.in_feed_mc) AS infeed, if(repaired, new_out_feed, m.out_feed_mc) AS outfeed
    FROM production_runs_mart m
    LEFT JOIN counter_repair r ON r.batch_id = m.batch_id
    LEFT JOIN booked b ON b.batch_id = m.batch_id
    LEFT JOIN tracker_records t ON t.run_key = m.run_key
)
SELECT batch_id, run_key, machine, product_date, repaired, coalesce(removed, 0) AS removed_segments,
       infeed AS in_feed_mc, outfeed AS out_feed_mc, tracked_infeed + coalesce(kept_infeed, 0) AS expected_infeed,
       stored_infeed - tracked_infeed - coalesce(all_infeed, 0) AS delta_before, infeed - expected_infeed AS delta_after,
       infeed - outfeed + 150 * (end_time IS NULL)::INT AS waste_tba, scanned_briks - infeed AS waste_op,
       fg_briks_amount, outfeed - fg_briks_amount AS waste_de, efficiency,
       total_downtime_seconds / 60 * 400 / nullif(outfeed, 0) AS loss_efficiency,
       if(machine[1] = 'M', outfeed * 0.0044::DOUBLE, NULL) AS tba_target
FROM corrected
