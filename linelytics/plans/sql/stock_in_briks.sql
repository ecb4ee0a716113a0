-- uses: warehouse_ingest
WITH parsed AS (
    SELECT *, if(regexp_full_match(trim(amount, ' '), '[-+]?[0-9]*\.?[0-9]*') AND regexp_matches(amount, '[0-9]'),
                 try_cast(amount AS DECIMAL(18, 2)), NULL) AS quantity
    FROM warehouse_ingest
)
SELECT moves.* REPLACE (moves.production_date::TIMESTAMP AS production_date,
                        moves.create_date::TIMESTAMP AS create_date),
       (moves.quantity::DECIMAL(19, 2) * packs.quantity)::DECIMAL(37, 4) AS briks
FROM (SELECT DISTINCT * FROM parsed WHERE filler_code <> 'Z2') moves
LEFT JOIN (SELECT * FROM parsed WHERE job_name = 'products') packs ON packs.product_id = moves.product_id
