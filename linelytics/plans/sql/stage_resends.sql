-- uses: stock_in_briks
SELECT product_id, production_date, create_date, amount AS resend_amount, group_code, machine_code, filler_code,
       strftime(production_date, '%Y%m%d') || filler_code AS recall_run_key,
       strftime(create_date, '%Y%m%d') || filler_code AS resend_run_key, briks AS resend_briks_amount
FROM stock_in_briks
WHERE job_name = 'resends'
