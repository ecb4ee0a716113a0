-- Every row that some load can select. `in_first_load` is false for those only an append takes.
SELECT * REPLACE (
           regexp_replace(strftime(production_date, '%Y-%m-%d %H:%M:%S.%f'), '\.0+$', '') AS production_date,
           regexp_replace(strftime(create_date, '%Y-%m-%d %H:%M:%S.%f'), '\.0+$', '') AS create_date,
           regexp_replace(strftime(plan_production_date, '%Y-%m-%d %H:%M:%S.%f'), '\.0+$', '') AS plan_production_date
       ),
       group_code || machine_code AS filler_code,
       selected.create_date AS created,
       job_name <> 'transactions' OR selected.production_date > TIMESTAMP '2025-12-31' AS in_first_load
FROM (
    SELECT 'transactions' AS job_name, in_carton_amount AS amount, * FROM wms_transactions
    WHERE transaction_type_id = '1'
    UNION ALL BY NAME
    SELECT 'resends' AS job_name, first_amount_carton AS amount, * FROM wms_resends
    WHERE tag_type = 1 AND year(production_date) >= 2026
    UNION ALL BY NAME
    SELECT 'receipts' AS job_name, * FROM wms_receipts WHERE plan_production_date IS NOT NULL
    UNION ALL BY NAME
    SELECT 'products' AS job_name, numbit AS amount, * FROM wms_products
) selected
