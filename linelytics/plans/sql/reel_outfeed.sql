-- uses: traced_slots
SELECT batch_id, count(*) OVER so_far::INT AS reel_seq, product_id, supplier_barcode,
       sum(briks) OVER so_far::BIGINT AS outfeed
FROM traced_slots
WHERE product_date >= DATE '2026-06-16' AND end_time_cip IS NULL
  AND (earlier IS NULL OR earlier.order_no <> order_no OR earlier.reel_no <> reel_no)
WINDOW so_far AS (PARTITION BY batch_id ORDER BY slot)
