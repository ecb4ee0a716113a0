-- uses: stage_batches, stage_receipts, stage_transactions
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'stage_batches', 'batch_id', 'not_null', count(*), count(*) - count(batch_id) FROM stage_batches
    UNION ALL
    SELECT 'stage_batches', 'product_date', 'not_null', count(*), count(*) - count(product_date) FROM stage_batches
    UNION ALL
    SELECT 'stage_batches', 'machine', 'not_null', count(*), count(*) - count(machine) FROM stage_batches
    UNION ALL
    SELECT 'stage_batches', 'scanned_briks', 'not_null', count(*), count(*) - count(scanned_briks) FROM stage_batches
    UNION ALL
    SELECT 'stage_receipts', 'run_key', 'not_null', count(*), count(*) - count(run_key) FROM stage_receipts
    UNION ALL
    SELECT 'stage_transactions', 'received_no', 'not_null', count(*), count(*) - count(received_no)
    FROM stage_transactions
    UNION ALL
    SELECT 'stage_batches', 'batch_id', 'unique', count(*), count(batch_id) FILTER (occurrence = 2)
    FROM (SELECT batch_id, row_number() OVER (PARTITION BY batch_id) AS occurrence FROM stage_batches)
) checks (model_name, column_name, rule_name, rows_checked, violations)
