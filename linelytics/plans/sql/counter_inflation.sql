-- uses: batch_infeeds
SELECT batch_id, machine, product_date, batch_infeed, tracker_infeed, batch_infeed - tracker_infeed AS inflation,
       coalesce(product_date >= DATE '2026-07-02' AND abs(inflation) > 1000, false) AS large_gap,
       segment_infeed, powercut_infeed, segment_kinds
FROM batch_infeeds
WHERE large_gap OR has_powercut
