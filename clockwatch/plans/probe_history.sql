-- Stored rows of the first registered address (owner of server 1) in the
-- 100 days before 2026-06-01, sites not joined, nothing masked.
WITH addr AS ({address_order})
SELECT d.dns_name, d.address, timezone('UTC', p.time_request_sent) AS time_request_sent,
       p.probe_site_id, timezone('UTC', p.time_response_received) AS time_response_received,
       p.round_trip_us, p.utc_offset_us
FROM service_probes p
JOIN addr d ON d.server_address_id = p.server_address_id
WHERE d.owner_id = (SELECT owner_id FROM monitored_servers WHERE server_id = 1)
  AND d.address = (SELECT address FROM server_addresses WHERE server_address_id = 1)
  AND p.time_request_sent >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 8640000 SECOND
ORDER BY d.dns_name, d.address_key, p.time_request_sent, p.probe_site_id
