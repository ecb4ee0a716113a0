-- uses: keyed_batches
SELECT batch_id, slot::INT AS slot, machine,
       try_cast(round(order_value) AS DECIMAL(38, 0))::VARCHAR AS order_no,
       try_cast(round(reel_value) AS DECIMAL(38, 0))::VARCHAR AS reel_no,
       order_no || reel_no AS supplier_barcode, supplier_no, declared_briks
FROM (
    SELECT batch_id, machine, unnest(generate_series(1, 45)) AS slot,
           unnest([*COLUMNS('^order_')]) AS order_value, unnest([*COLUMNS('^reel_')]) AS reel_value,
           unnest([*COLUMNS('^supplier_')]) AS supplier_no, unnest([*COLUMNS('^var_count_')]) AS declared_briks
    FROM keyed_batches
)
WHERE order_no IS NOT NULL
