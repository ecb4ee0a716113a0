-- uses: batch_infeeds
SELECT batch_id, machine, product_date, batch_infeed, tracker_infeed + segment_infeed AS expected_infeed,
       batch_infeed - expected_infeed AS delta
FROM batch_infeeds
WHERE product_date >= DATE '2026-07-11'
