WITH saves AS (
    SELECT DISTINCT *, (ts, write_no) AS place, coalesce(in_feed_mc, 0) = 0 OR coalesce(out_feed_mc, 0) = 0 AS is_bad
    FROM batch_writes),
stamps AS (
    SELECT batch_id, max(place) AS place, arg_max(is_bad, place) AS is_bad FROM saves WHERE is_trusted GROUP BY 1),
culprits AS (
    SELECT saves.* FROM saves JOIN stamps USING (batch_id)
    WHERE saves.is_bad AND NOT stamps.is_bad AND saves.place > stamps.place
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY saves.place) = 1),
offers AS (
    FROM saves UNPIVOT INCLUDE NULLS (amount FOR counter IN (in_feed_mc, out_feed_mc, in_feed_de_mc, sampling_waste))),
guarded AS (
    SELECT batch_id, counter, coalesce(
        arg_max_null(amount, place) FILTER (is_trusted OR amount <> 0),
        arg_max_null(amount, place) FILTER (is_trusted OR amount IS NOT NULL)) AS amount
    FROM offers GROUP BY ALL),
wiped AS (
    SELECT batch_id, nullif(upper(trim(machine)), '') AS machine, in_feed_mc, out_feed_mc, in_feed_de_mc, sampling_waste
    FROM batch_records WHERE end_time IS NOT NULL AND (coalesce(in_feed_mc, 0) = 0 OR coalesce(out_feed_mc, 0) = 0)),
counters AS (
    SELECT *, IF(old_amount <> 0, old_amount, coalesce(amount, old_amount)) AS new_amount
    FROM (FROM wiped UNPIVOT INCLUDE NULLS (
        old_amount FOR counter IN (in_feed_mc, out_feed_mc, in_feed_de_mc, sampling_waste)))
    LEFT JOIN guarded USING (batch_id, counter)),
restored AS (
    SELECT batch_id, machine, map(list(counter), list(new_amount)) AS amounts,
           string_agg(counter, ',' ORDER BY instr('in_feed_mc out_feed_mc in_feed_de_mc sampling_waste', counter))
               FILTER (new_amount IS DISTINCT FROM old_amount) AS changed
    FROM counters GROUP BY ALL)
SELECT batch_id, restored.machine,
       CASE WHEN stamps.is_bad IS NULL THEN 'NO STAMP' WHEN stamps.is_bad THEN 'EMPTY STAMP'
            WHEN write_no IS NOT NULL THEN 'OVERWRITTEN' ELSE 'UNEXPLAINED' END AS cause,
       write_no, ts AS wiped_at, app_name, login_name, host_name,
       amounts['in_feed_mc'] AS in_feed_mc, amounts['out_feed_mc'] AS out_feed_mc,
       amounts['in_feed_de_mc'] AS in_feed_de_mc, amounts['sampling_waste'] AS sampling_waste,
       coalesce(changed, '') AS restored_columns
FROM restored LEFT JOIN stamps USING (batch_id) LEFT JOIN culprits USING (batch_id)
