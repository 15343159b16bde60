-- Probes whose address or site no longer exists, and which is missing.
SELECT p.probe_attempt_id,
       CASE WHEN a.server_address_id IS NULL AND s.probe_site_id IS NULL THEN 'both'
            WHEN a.server_address_id IS NULL THEN 'address'
            ELSE 'site' END AS reason
FROM service_probes p
LEFT JOIN (SELECT DISTINCT server_address_id FROM server_addresses) a
       ON a.server_address_id = p.server_address_id
LEFT JOIN (SELECT DISTINCT probe_site_id FROM probe_sites) s
       ON s.probe_site_id = p.probe_site_id
WHERE a.server_address_id IS NULL OR s.probe_site_id IS NULL
