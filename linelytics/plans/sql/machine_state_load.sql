SELECT seq, machine, row_number() OVER (PARTITION BY machine ORDER BY ts, seq) AS update_no, * EXCLUDE (seq, machine)
FROM (SELECT DISTINCT * REPLACE (upper(trim(machine, ' ')) AS machine) FROM machine_state)
WHERE machine <> ''
