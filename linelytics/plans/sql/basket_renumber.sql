-- uses: basket_numbers
WITH earlier AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, basket_type ORDER BY basket_id) AS basket_no
    FROM (
        SELECT DISTINCT ON (basket_id) * FROM basket_edits WHERE ts <= TIMESTAMP '2026-07-15 09:00:00'
        ORDER BY ts DESC, edit_no DESC
    )
    WHERE edit_kind <> 'DELETE'
)
SELECT basket_id, if(earlier.basket_no IS NULL, 'INSERTED', 'RENUMBERED') AS change_kind,
       later.product_id, later.basket_type, earlier.basket_no AS old_no,
       if(later.product_id IS NULL, earlier.basket_no, later.basket_no) AS new_no
FROM basket_numbers later LEFT JOIN earlier USING (basket_id)
WHERE old_no IS NULL OR old_no <> new_no
UNION ALL
SELECT basket_id, 'DELETED', product_id, basket_type, basket_no, NULL
FROM earlier ANTI JOIN basket_numbers USING (basket_id)
