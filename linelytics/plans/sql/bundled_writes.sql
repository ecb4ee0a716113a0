SELECT write_id, min(ts) AS log_time, count(*) AS row_count,
       count(*) || string_agg('|' || name || ':' || coalesce(step::VARCHAR, 'NULL'), '' ORDER BY name, seq) AS detail,
       coalesce(bool_or(step = 13), false) AS has_step_13
FROM (
    SELECT DISTINCT write_id, seq, ts, step, coalesce(nullif(upper(trim(machine, ' ')), ''), '?') AS name
    FROM machine_state
)
GROUP BY write_id
HAVING count(*) > 1
