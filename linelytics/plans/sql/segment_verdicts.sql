-- uses: keyed_batches
SELECT s.segment_id, s.machine, s.batch_id, s.segment_no, s.ended_by, s.in_feed_seg, s.out_feed_seg, s.reset_time,
       CASE WHEN b.start_time IS NULL THEN 'BATCH NEVER STARTED'
            WHEN b.start_time > s.reset_time THEN 'SEGMENT PREDATES BATCH'
            WHEN b.end_time < s.reset_time THEN 'SEGMENT AFTER BATCH ENDED'
            ELSE 'looks legitimate' END AS verdict,
       max(around.batch_id) AS should_be
FROM (SELECT * REPLACE (nullif(upper(trim(machine, ' ')), '') AS machine) FROM segment_records) s
JOIN keyed_batches b ON b.batch_id = s.batch_id
LEFT JOIN keyed_batches around
    ON around.machine = s.machine AND s.reset_time BETWEEN around.start_time AND coalesce(around.end_time, 'infinity')
WHERE s.log_time >= TIMESTAMP '2026-06-15 09:30:00' OR s.ended_by = 'POWERCUT'
GROUP BY ALL
