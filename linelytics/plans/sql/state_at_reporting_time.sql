-- uses: machine_state_load
SELECT DISTINCT ON (machine) machine, infeed, outfeed
FROM machine_state_load
WHERE ts <= TIMESTAMP '2026-07-15 09:30:00'
ORDER BY update_no DESC
