-- uses: step_transitions
SELECT seq, machine, ts, step_to
FROM step_transitions
WHERE step_from = 11 AND step_to <> 8
