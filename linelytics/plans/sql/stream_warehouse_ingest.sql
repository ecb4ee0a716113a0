-- uses: warehouse_ingest
SELECT * EXCLUDE (plan_production_date)
FROM warehouse_ingest
WHERE job_name IN ('transactions', 'resends')
