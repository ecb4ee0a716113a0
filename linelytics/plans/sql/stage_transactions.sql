-- uses: stock_in_briks
SELECT received_no, product_id, production_date, create_date, amount AS in_carton_amount,
       group_code, machine_code, filler_code, production_date::DATE AS plan_production_date,
       strftime(production_date, '%Y%m%d') || filler_code AS run_key, briks AS total_briks_amount
FROM stock_in_briks
WHERE job_name = 'transactions'
