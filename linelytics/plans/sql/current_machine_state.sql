-- uses: machine_state_load
SELECT machine,
       machine[1] AS machine_group,
       CASE WHEN machine[1] IN ('A', 'B', 'D', 'M') THEN 'CIP' ELSE 'STEP13' END AS end_policy,
       machine[1] IN ('A', 'B', 'D', 'M', 'F', 'G', 'H', 'K') AS polled,
       seq, ts, step, final_cip, infeed, outfeed, infeed_de
FROM machine_state_load
QUALIFY update_no = max(update_no) OVER (PARTITION BY machine)
