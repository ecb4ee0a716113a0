-- uses: machine_state_load
SELECT later.*, earlier
FROM machine_state_load later
JOIN machine_state_load earlier ON earlier.machine = later.machine AND earlier.update_no = later.update_no - 1
