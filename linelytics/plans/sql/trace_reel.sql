-- uses: reel_links
SELECT *, count(DISTINCT batch_id) OVER reel AS reel_batch_count,
       sum(pallet_count) OVER reel::BIGINT AS reel_pallet_count
FROM (
    SELECT supplier_barcode, batch_id, supplier_no,
           string_agg(pallet_no::VARCHAR, ',' ORDER BY pallet_no) AS pallet_nos, count(*) AS pallet_count
    FROM reel_links
    GROUP BY ALL
)
WINDOW reel AS (PARTITION BY supplier_barcode)
