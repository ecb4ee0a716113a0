-- uses: warehouse_ingest, warehouse_incremental_load
SELECT job_name, production_date[:10]::DATE AS production_day, filler_code,
       count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after
FROM (
    SELECT *, true AS was_there, job_name = 'resends' AS is_there FROM warehouse_incremental_load
    UNION ALL BY NAME
    SELECT *, false AS was_there, true AS is_there FROM warehouse_ingest WHERE job_name = 'transactions'
)
GROUP BY ALL
