-- uses: labelled_runs
WITH days AS (
    SELECT week_start, machine_group, run_key, fg_briks_amount AS goods, sum(scanned_briks) AS issued,
           goods IS NOT NULL AND count(*) = count(*) FILTER (end_time IS NOT NULL AND scanned_briks > 0) AS measured
    FROM labelled_runs
    WHERE start_time IS NOT NULL
    GROUP BY week_start, machine_group, run_key, fg_briks_amount
)
SELECT week_start, machine_group,
       count(*) FILTER (measured) AS measured_days, count(*) FILTER (NOT measured) AS unmeasured_days,
       (sum(issued) FILTER (measured))::BIGINT AS scanned_briks,
       (sum(goods) FILTER (measured))::BIGINT AS fg_briks_amount,
       fg_briks_amount / scanned_briks AS actual_yield, 0.9856::DOUBLE AS expected_yield,
       actual_yield - expected_yield AS yield_variance, actual_yield >= expected_yield AS yield_met
FROM days
GROUP BY week_start, machine_group
