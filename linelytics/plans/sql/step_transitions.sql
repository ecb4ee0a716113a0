-- uses: update_pairs
SELECT seq, machine, ts, earlier.step AS step_from, step AS step_to
FROM update_pairs
WHERE step <> earlier.step
