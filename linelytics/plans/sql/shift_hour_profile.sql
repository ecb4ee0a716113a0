-- uses: two_hour_performance
SELECT machine, (hour(window_start) % 8)::INT AS shift_hour, count(*) AS window_count,
       avg(briks) AS avg_briks, avg(fill_minutes) AS avg_fill_minutes, avg(efficiency) AS avg_efficiency
FROM two_hour_performance
WHERE fill_minutes > 0
GROUP BY ALL
