-- uses: write_pairs
SELECT * EXCLUDE (old_scanned, new_scanned, is_trusted)
FROM write_pairs
WHERE (old_infeed, old_outfeed, old_de, old_sw, old_end_time)
      IS DISTINCT FROM (new_infeed, new_outfeed, new_de, new_sw, new_end_time)
