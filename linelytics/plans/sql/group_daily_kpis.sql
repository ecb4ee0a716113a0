-- uses: labelled_runs
WITH days AS (
    SELECT machine_group, product_date, week_label, date_status, count(*) AS run_count,
           sum(COLUMNS(['downtime_count', 'de_downtime_count']))::BIGINT,
           sum(COLUMNS(['in_feed_mc', 'out_feed_mc', 'scanned_briks']))::BIGINT,
           sum(if(is_counted, fg_briks_amount, 0))::BIGINT AS fg_briks_amount,
           sum(COLUMNS(['waste_tba', 'waste_op']))::BIGINT,
           sum(if(is_counted, waste_de, 0))::BIGINT AS waste_de,
           sum(run_duration_minutes)::BIGINT AS total_run_minutes,
           sum(total_downtime_seconds) / 60 AS total_downtime_minutes,
           sum(total_de_downtime_seconds) / 60 AS de_downtime_minutes,
           sum(tba_actual_downtime_seconds) / 60 AS tba_actual_downtime_minutes,
           sum(fg_briks_amount) AS goods, sum(waste_de) AS line_waste
    FROM (SELECT *, NOT regexp_matches(product_id, '\d\.\d') AS is_counted FROM labelled_runs)
    WHERE end_time IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (goods, line_waste),
       goods / nullif(total_run_minutes * 400, 0) AS efficiency,
       (waste_tba + waste_op + line_waste) / nullif(goods, 0) AS waste_pct,
       waste_tba / nullif(out_feed_mc, 0) AS waste_tba_pct, waste_op / nullif(out_feed_mc, 0) AS waste_op_pct,
       total_downtime_minutes / nullif(total_run_minutes, 0) AS availability_loss,
       1 - out_feed_mc / nullif((total_run_minutes - total_downtime_minutes) * 400, 0) AS performance_loss
FROM days
