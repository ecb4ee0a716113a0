-- uses: basket_numbers
SELECT basket_id, product_id, basket_type, if(product_id IS NULL, NULL, basket_no) AS basket_no
FROM basket_numbers
