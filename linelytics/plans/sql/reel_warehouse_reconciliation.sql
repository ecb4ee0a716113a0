-- uses: production_runs_mart, reel_pallet_ranges
WITH runs AS (
    SELECT run_key, machine, product_date, count(*) AS batch_count, sum(out_feed_mc)::BIGINT AS out_feed_mc,
           max(transaction_briks) AS received_briks
    FROM production_runs_mart
    WHERE machine[1] = 'M'
    GROUP BY ALL
), declared AS (
    SELECT run_key, count(reel_seq) AS reel_count, count(reel_seq) - count(supplier_barcode) AS unknown_reels,
           coalesce(sum(end_count - start_count), 0)::BIGINT AS declared_briks
    FROM production_runs_mart LEFT JOIN reel_pallet_ranges USING (batch_id)
    GROUP BY run_key
)
SELECT run_key, machine, product_date, batch_count, out_feed_mc, reel_count, unknown_reels, declared_briks,
       received_briks, declared_briks - received_briks AS gap_briks,
       CASE WHEN received_briks IS NULL THEN 'NOT RECEIVED' WHEN reel_count = 0 THEN 'NO REELS'
            WHEN declared_briks < received_briks THEN 'SHORT' WHEN unknown_reels > 0 THEN 'UNKNOWN REEL'
            ELSE 'COVERED' END AS coverage
FROM runs JOIN declared USING (run_key)
