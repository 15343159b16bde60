-- Loading codes qzx01, the code of site 1, qzx01 again and qzy02: new codes
-- numbered after the largest stored id in order of first appearance.
WITH top AS (SELECT max(probe_site_id) AS top FROM probe_sites)
SELECT 'qzx01' AS site_location_id, 'inserted' AS status, CAST(top + 1 AS INTEGER) AS probe_site_id FROM top
UNION ALL
SELECT site_location_id, 'exists', probe_site_id FROM probe_sites WHERE probe_site_id = 1
UNION ALL
SELECT 'qzy02', 'inserted', CAST(top + 2 AS INTEGER) FROM top
