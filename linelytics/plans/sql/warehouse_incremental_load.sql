-- uses: warehouse_rows
WITH moves AS (SELECT * FROM warehouse_rows WHERE job_name IN ('transactions', 'resends')),
run_1 AS (
    SELECT *, posted_at <= TIMESTAMP '2026-07-05' AND in_first_load AS in_1,
           max(created) FILTER (in_1) OVER (PARTITION BY job_name) AS mark_1
    FROM moves
),
run_2 AS (
    SELECT *, posted_at <= TIMESTAMP '2026-07-12' AND if(mark_1 IS NULL, in_first_load, created > mark_1) AS in_2,
           coalesce(max(created) FILTER (in_2) OVER (PARTITION BY job_name), mark_1) AS mark_2
    FROM run_1
),
run_3 AS (
    SELECT *, if(mark_2 IS NULL, in_first_load, created > mark_2) AS in_3,
           coalesce(max(created) FILTER (in_3) OVER (PARTITION BY job_name), mark_2) AS mark_3
    FROM run_2
)
SELECT job_name, received_no, product_id, production_date, amount, create_date, group_code, machine_code, filler_code,
       -- A run that leaves no watermark is replaced by the next.
       CASE WHEN in_1 AND mark_1 IS NOT NULL THEN 1
            WHEN in_2 AND mark_2 IS NOT NULL THEN 2
            WHEN in_3 THEN 3 END AS run_no,
       [mark_1, mark_2, mark_3][run_no] AS watermark_after
FROM run_3
WHERE run_no IS NOT NULL
