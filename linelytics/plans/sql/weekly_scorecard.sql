-- uses: labelled_runs
WITH units AS (
    SELECT week_start, unit_kind, unit, machine_group, count(*) AS run_count,
           coalesce(sum(fg_briks_amount), 0)::BIGINT AS fg_briks_amount,
           coalesce(sum(run_duration_minutes), 0)::BIGINT AS run_minutes,
           sum(list_sum([0, waste_tba, waste_op, waste_de]))::BIGINT AS waste_briks
    FROM (
        SELECT *, unnest(['MACHINE', 'GROUP']) AS unit_kind, unnest([machine, machine_group]) AS unit FROM labelled_runs
    )
    WHERE end_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, fg_briks_amount / nullif(run_minutes / 60, 0) AS briks_per_hour,
       fg_briks_amount / nullif(run_minutes * 400, 0) AS efficiency,
       if(fg_briks_amount = 0, 0, waste_briks / fg_briks_amount) AS waste_pct,
       efficiency >= 0.9322 AS efficiency_met, waste_pct <= 0.0065 AS waste_met
FROM units
