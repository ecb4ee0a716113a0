-- uses: update_pairs
SELECT seq, signal_name, CASE WHEN is_on THEN 'RISE' ELSE 'FALL' END AS edge, machine, ts, step
FROM (
    SELECT seq, machine, ts, step,
           unnest(['final_cip', 'in_roll', 'end_roll', 'strip_splice', 'de_not_ready']) AS signal_name,
           unnest([final_cip, in_roll, end_roll, strip_splice, de_not_ready]) AS is_on,
           unnest([earlier.final_cip, earlier.in_roll, earlier.end_roll, earlier.strip_splice, earlier.de_not_ready])
               AS was_on
    FROM update_pairs
)
WHERE is_on <> was_on
