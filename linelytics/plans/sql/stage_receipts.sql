SELECT received_no, product_id, production_date, plan_production_date, group_code, machine_code,
       group_code || machine_code AS filler_code, strftime(plan_production_date, '%Y%m%d') || filler_code AS run_key
FROM wms_receipts
WHERE plan_production_date IS NOT NULL AND filler_code <> 'Z2'
