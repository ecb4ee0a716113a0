-- uses: keyed_batches, write_pairs
WITH last_scans AS (
    SELECT DISTINCT ON (run_key) run_key, log_time, new_scanned
    FROM write_pairs JOIN keyed_batches USING (batch_id)
    WHERE new_scanned <> 0 AND new_scanned <> coalesce(old_scanned, 0)
    ORDER BY log_time DESC, write_no DESC
),
merged AS (
    SELECT t.run_key, in_feed_mc, date_diff('minute', start_time, coalesce(end_time, last_updated)) AS run_minutes,
           coalesce(new_scanned, scanned_briks) AS scanned, coalesce(log_time, last_updated) AS touched,
           log_time IS NOT NULL AS updated
    FROM tracker_records t
    LEFT JOIN last_scans s ON s.run_key = t.run_key AND log_time > coalesce(last_updated, '-infinity')
)
SELECT run_key, scanned AS scanned_briks, if(in_feed_mc > 0, scanned - in_feed_mc, NULL) AS waste_op,
       if(scanned > 0 AND run_minutes > 0, scanned / (run_minutes * 400), NULL) AS efficiency_scanned,
       touched AS last_updated, updated
FROM merged
