-- uses: traced_slots
WITH kept AS (
    SELECT *, lag(supplier_no) OVER (PARTITION BY batch_id ORDER BY slot) AS kept_supplier
    FROM traced_slots
    WHERE earlier.supplier_no IS NULL
       OR true IN (earlier.supplier_no <> supplier_no, earlier.order_no <> order_no, earlier.reel_no <> reel_no)
),
counted AS (
    SELECT r.batch_id, count(*)::INT AS reel_seq, r.product_id, r.order_no, r.supplier_no, r.supplier_barcode,
           (count(*) FILTER (upto.kept_supplier IS NULL OR upto.kept_supplier <> upto.supplier_no))::INT
               AS supplier_run,
           (sum(upto.briks) - r.briks)::BIGINT AS start_count, sum(upto.briks)::BIGINT AS end_count
    FROM kept r JOIN kept upto ON upto.batch_id = r.batch_id AND upto.slot <= r.slot
    GROUP BY r.batch_id, r.slot, r.product_id, r.order_no, r.supplier_no, r.supplier_barcode, r.briks
)
SELECT * EXCLUDE (base), (start_count - base) // 4800 + 1 AS start_pallet,
       ceil((end_count - base) / 4800)::BIGINT AS end_pallet
FROM counted
JOIN (SELECT batch_id, supplier_run, min(start_count) AS base FROM counted GROUP BY ALL) USING (batch_id, supplier_run)
