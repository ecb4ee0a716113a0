-- uses: keyed_batches, state_at_reporting_time
WITH copies AS (
    SELECT max(batch_id) AS batch_id, infeed, outfeed, true AS copied
    FROM keyed_batches JOIN state_at_reporting_time USING (machine)
    WHERE machine[1] = 'M' AND end_time IS NULL
    GROUP BY machine, infeed, outfeed
)
SELECT batch_id, machine, if(copied, infeed, in_feed_mc) AS in_feed_mc, if(copied, outfeed, out_feed_mc) AS out_feed_mc,
       coalesce(copied, false) AS synced
FROM keyed_batches LEFT JOIN copies USING (batch_id)
