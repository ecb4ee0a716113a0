-- uses: reel_pallet_map
SELECT DISTINCT supplier_barcode, batch_id, supplier_no, pallet_no
FROM reel_pallet_map
WHERE supplier_barcode IS NOT NULL
