SELECT write_no, batch_id, nullif(upper(trim(machine, ' ')), '') AS machine, ts AS log_time,
       lag(in_feed_mc) OVER saves AS old_infeed, in_feed_mc AS new_infeed,
       lag(out_feed_mc) OVER saves AS old_outfeed, out_feed_mc AS new_outfeed,
       lag(in_feed_de_mc) OVER saves AS old_de, in_feed_de_mc AS new_de,
       lag(sampling_waste) OVER saves AS old_sw, sampling_waste AS new_sw,
       lag(end_time) OVER saves AS old_end_time, end_time AS new_end_time,
       lag(scanned_briks) OVER saves AS old_scanned, scanned_briks AS new_scanned,
       is_trusted, app_name, login_name, host_name
FROM (SELECT DISTINCT * FROM batch_writes)
WINDOW saves AS (PARTITION BY batch_id ORDER BY ts, write_no)
