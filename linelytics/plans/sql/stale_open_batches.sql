-- uses: keyed_batches
SELECT batch_id, machine, end_time, date_diff('hour', end_time, TIMESTAMP '2026-07-15 09:30:00') AS hours_open
FROM keyed_batches
WHERE machine[1] IN ('A', 'B', 'D', 'M') AND end_time_cip IS NULL AND end_time < TIMESTAMP '2026-07-15 01:30:00'
