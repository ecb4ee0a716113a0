-- uses: reel_pallet_ranges
SELECT batch_id, reel_seq, unnest(generate_series(start_pallet, end_pallet)) AS pallet_no,
       product_id, order_no, supplier_no, supplier_barcode, supplier_run
FROM reel_pallet_ranges
