-- uses: reel_links
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.supplier_barcode AS reel, b.supplier_barcode AS other
    FROM reel_links a
    JOIN reel_links b
        ON a.batch_id = b.batch_id AND a.pallet_no = b.pallet_no AND a.supplier_no IS NOT DISTINCT FROM b.supplier_no
),
reachable AS (
    SELECT reel, other FROM neighbours
    UNION
    SELECT reachable.reel, neighbours.other FROM reachable JOIN neighbours ON neighbours.reel = reachable.other
),
members AS (SELECT reel AS supplier_barcode, min(other) AS cluster_barcode FROM reachable GROUP BY reel)
SELECT *
FROM members
JOIN (
    SELECT cluster_barcode, count(DISTINCT supplier_barcode) AS reel_count,
           count(DISTINCT (batch_id, supplier_no, pallet_no)) AS pallet_count, count(DISTINCT batch_id) AS batch_count
    FROM members JOIN reel_links USING (supplier_barcode)
    GROUP BY cluster_barcode
) USING (cluster_barcode)
