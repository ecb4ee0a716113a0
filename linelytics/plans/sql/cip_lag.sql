-- uses: keyed_batches
SELECT batch_id, machine, product_date, end_time, end_time_cip,
       date_diff('minute', end_time, end_time_cip) AS gap_minutes
FROM keyed_batches
WHERE product_date >= DATE '2026-07-02' AND machine[1] IN ('A', 'B', 'D', 'M') AND gap_minutes IS NOT NULL
