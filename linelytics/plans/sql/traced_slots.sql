-- uses: reel_slots
SELECT s.*, product_id, product_date, end_time_cip, coalesce(declared_briks, 0) AS briks,
       lag(s) OVER (PARTITION BY batch_id ORDER BY slot) AS earlier
FROM reel_slots s JOIN batch_records USING (batch_id)
WHERE s.machine[1] = 'M'
