SELECT *, strftime(product_date, '%Y%m%d') || machine AS run_key
FROM (SELECT * REPLACE (nullif(upper(trim(machine, ' ')), '') AS machine) FROM batch_records)
