-- uses: stage_batches, stage_transactions, stage_resends
WITH booked AS (
    SELECT *,
           (SELECT trunc(sum(total_briks_amount))::BIGINT FROM stage_transactions t WHERE t.run_key = b.run_key)
               AS transaction_briks,
           (SELECT trunc(sum(resend_briks_amount))::BIGINT FROM stage_resends WHERE resend_run_key = b.run_key)
               AS resend_briks,
           (SELECT min(plan_production_date) FROM stage_transactions t WHERE t.run_key[:9] = b.run_key[:9]) AS planned
    FROM stage_batches b
)
SELECT batch_id, run_key, machine, product_date, planned AS plan_production_date, product_id,
       start_time, end_time, end_time_cip, date_diff('minute', start_time, end_time) AS run_duration_minutes,
       in_feed_mc, out_feed_mc, waste_tba, scanned_briks, scanned_briks - in_feed_mc AS waste_op,
       transaction_briks, resend_briks, transaction_briks - coalesce(resend_briks, 0) AS fg_briks_amount,
       out_feed_mc - fg_briks_amount AS waste_de,
       fg_briks_amount / nullif(run_duration_minutes * 400, 0) AS efficiency,
       total_downtime_seconds / 60 * 400 / nullif(out_feed_mc, 0) AS loss_efficiency,
       if(machine[1] = 'M', out_feed_mc * 0.0044::DOUBLE, NULL) AS tba_target,
       downtime_count, total_downtime_seconds, de_downtime_count, total_de_downtime_seconds,
       greatest(total_downtime_seconds - total_de_downtime_seconds, 0) AS tba_actual_downtime_seconds
FROM booked
