-- uses: reel_links
SELECT bad.batch_id AS bad_batch_id, bad.supplier_no AS bad_supplier_no, bad.pallet_no AS bad_pallet_no,
       reached.batch_id, reached.supplier_no, reached.pallet_no, count(*) AS shared_reels
FROM reel_links bad JOIN reel_links reached USING (supplier_barcode)
GROUP BY ALL
