-- uses: reel_pallet_map
SELECT batch_id, supplier_no, pallet_no, count(DISTINCT supplier_barcode) AS reel_count,
       coalesce(string_agg(DISTINCT supplier_barcode, ',' ORDER BY supplier_barcode), '') AS supplier_barcodes,
       count(supplier_barcode) < count(*) AS has_unknown_reel
FROM reel_pallet_map
GROUP BY ALL
