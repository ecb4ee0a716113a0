-- uses: keyed_batches
SELECT batch_id, machine, start_time, end_time, end_time_cip, in_feed_mc, out_feed_mc, in_feed_de_mc, sampling_waste
FROM keyed_batches
WHERE end_time >= TIMESTAMP '2026-06-29' AND (in_feed_mc IS NULL OR out_feed_mc IS NULL)
