-- uses: labelled_runs, state_at_reporting_time
WITH overlaid AS (
    SELECT * FROM labelled_runs WHERE end_time IS NOT NULL
    UNION ALL BY NAME
    SELECT * REPLACE (
               infeed AS in_feed_mc, outfeed AS out_feed_mc, infeed + 150 - outfeed AS waste_tba,
               scanned_briks - infeed AS waste_op, outfeed - fg_briks_amount AS waste_de,
               so_far AS run_duration_minutes, outfeed / nullif(so_far * 400, 0) AS efficiency
           )
    FROM (SELECT *, date_diff('minute', start_time, TIMESTAMP '2026-07-15 09:30:00') AS so_far FROM labelled_runs)
    LEFT JOIN state_at_reporting_time USING (machine)
    WHERE end_time IS NULL
)
SELECT batch_id, run_key, machine, product_date, in_feed_mc, out_feed_mc, waste_tba, waste_op, waste_de,
       fg_briks_amount, run_duration_minutes AS live_duration_minutes, efficiency AS efficiency_live,
       total_downtime_seconds / 60 AS downtime_minutes,
       (waste_tba + waste_op + waste_de) / nullif(fg_briks_amount, 0) AS waste_pct,
       waste_tba / nullif(out_feed_mc, 0) AS waste_tba_pct, waste_op / nullif(out_feed_mc, 0) AS waste_op_pct,
       downtime_minutes / nullif(run_duration_minutes, 0) AS availability_loss,
       1 - out_feed_mc / nullif((run_duration_minutes - downtime_minutes) * 400, 0) AS performance_loss,
       week_label, date_status
FROM overlaid
