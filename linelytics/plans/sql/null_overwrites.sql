-- uses: write_pairs
SELECT write_no, batch_id, machine, log_time, old_infeed, is_trusted, app_name, login_name, host_name
FROM write_pairs
WHERE new_infeed IS NULL AND old_infeed IS NOT NULL
