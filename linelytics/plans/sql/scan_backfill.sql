-- uses: keyed_batches
WITH newest AS (SELECT DISTINCT ON (run_key) * FROM keyed_batches ORDER BY batch_id DESC),
timed AS (
    SELECT *, date_diff('minute', start_time, coalesce(end_time, last_updated)) AS run_minutes FROM tracker_records
)
SELECT t.run_key, b.batch_id, t.scanned_briks AS old_scanned_briks, b.scanned_briks,
       if(t.in_feed_mc > 0, b.scanned_briks - t.in_feed_mc, NULL) AS waste_op,
       if(run_minutes > 0, b.scanned_briks / (run_minutes * 400), NULL) AS efficiency_scanned
FROM timed t
JOIN newest b ON b.product_date = t.product_date AND b.machine = upper(trim(t.machine, ' '))
WHERE b.scanned_briks > 0 AND b.scanned_briks <> t.scanned_briks
