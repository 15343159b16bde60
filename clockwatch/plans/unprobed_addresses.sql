-- Stored addresses without a probe from an existing site in the week before 2026-06-01.
WITH addr AS ({address_order}),
sited AS (
    SELECT p.server_address_id, p.time_request_sent
    FROM service_probes p
    WHERE p.probe_site_id IN (SELECT probe_site_id FROM probe_sites)
)
SELECT d.owner_id, d.dns_name, d.address,
       timezone('UTC', (SELECT max(x.time_request_sent) FROM sited x
                        WHERE x.server_address_id = d.server_address_id)) AS last_request_sent
FROM addr d
WHERE NOT EXISTS (
    SELECT 1 FROM sited x
    WHERE x.server_address_id = d.server_address_id
      AND x.time_request_sent >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 604800 SECOND)
