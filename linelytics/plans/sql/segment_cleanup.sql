-- uses: segment_verdicts
SELECT segment_id, batch_id, segment_no, in_feed_seg, out_feed_seg,
       segment_id IN (SELECT segment_id FROM segment_verdicts WHERE verdict <> 'looks legitimate') AS removed
FROM segment_records
