-- uses: keyed_batches
WITH newest AS (
    SELECT DISTINCT ON (run_key) * FROM keyed_batches WHERE product_date = DATE '2026-07-13' ORDER BY batch_id DESC
),
merged AS (
    SELECT run_key, b.start_time, b.end_time, b.end_time_cip,
           if(b.in_feed_mc > 0, b.in_feed_mc, t.in_feed_mc) AS in_feed_mc,
           if(b.out_feed_mc > 0, b.out_feed_mc, t.out_feed_mc) AS out_feed_mc,
           coalesce(b.scanned_briks, 0) AS scanned_briks,
           TIMESTAMP '2026-07-15 09:30:00' AS last_updated, true AS refreshed
    FROM tracker_records t JOIN newest b USING (run_key)
    UNION ALL BY NAME
    SELECT *, false AS refreshed FROM tracker_records ANTI JOIN newest USING (run_key)
)
SELECT run_key, start_time, end_time, end_time_cip,
       date_diff('minute', start_time, coalesce(end_time, last_updated)) AS run_duration_minutes,
       in_feed_mc, out_feed_mc, scanned_briks,
       if(in_feed_mc > 0 AND out_feed_mc > 0, in_feed_mc - out_feed_mc, NULL) AS waste_tba,
       if(in_feed_mc > 0, scanned_briks - in_feed_mc, NULL) AS waste_op,
       last_updated, refreshed
FROM merged
