-- uses: warehouse_rows
SELECT job_name, received_no, product_id, production_date, amount, create_date, group_code, machine_code, filler_code,
       plan_production_date
FROM warehouse_rows
WHERE in_first_load
