-- uses: stage_batches
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY total_downtime_seconds DESC, machine)::INT AS downtime_rank,
       * EXCLUDE (week_start)
FROM (
    SELECT product_date - dayofweek(product_date)::INT AS week_start, machine, count(*) AS run_count,
           sum(COLUMNS(['downtime_count', 'total_downtime_seconds', 'total_de_downtime_seconds']))::BIGINT,
           sum(greatest(total_downtime_seconds - total_de_downtime_seconds, 0))::BIGINT AS own_downtime_seconds
    FROM stage_batches
    GROUP BY ALL
)
QUALIFY downtime_rank <= 5
