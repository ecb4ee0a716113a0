-- uses: production_runs_mart
SELECT *, machine[1] AS machine_group,
       product_date - dayofweek(product_date)::INT AS week_start,
       -- %U counts the Sundays so far, so it is one short unless the year began on one.
       strftime(product_date, '%U')::INT + (dayofweek(date_trunc('year', product_date)) > 0)::INT AS week_no,
       if(week_start = DATE '2026-07-12', 'Current Week', 'Week ' || week_no) AS week_label,
       if(product_date = DATE '2026-07-15', 'Today', strftime(product_date, '%Y/%m/%d')) AS date_status
FROM production_runs_mart
