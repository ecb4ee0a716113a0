-- uses: production_runs_mart
SELECT product_id, count(*) AS run_count, sum(scanned_briks)::BIGINT AS scanned_briks,
       sum(COLUMNS(['in_feed_mc', 'out_feed_mc', 'fg_briks_amount']))::BIGINT
FROM production_runs_mart
GROUP BY product_id
