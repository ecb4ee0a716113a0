SELECT basket_id, product_id, basket_type, barcode,
       row_number() OVER (PARTITION BY product_id, basket_type ORDER BY basket_id) AS basket_no
FROM (SELECT DISTINCT ON (basket_id) * FROM basket_edits ORDER BY ts DESC, edit_no DESC)
WHERE edit_kind <> 'DELETE'
