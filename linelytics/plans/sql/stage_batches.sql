-- uses: keyed_batches
SELECT batch_id, run_key, machine, product_date, product_id, start_time, end_time, end_time_cip,
       in_feed_mc, out_feed_mc, in_feed_mc - out_feed_mc + 150 * (end_time IS NULL)::INT AS waste_tba, scanned_briks,
       coalesce(COLUMNS('downtime'), 0)
FROM keyed_batches
WHERE run_key IS NOT NULL
