-- Probes with no response time, with owner, site code, name and address.
WITH addr AS ({address_order})
SELECT d.owner_id AS server_owner, st.site_location_id AS probe_site, d.dns_name, d.address,
       timezone('UTC', p.time_request_sent) AS time_request_sent
FROM service_probes p
JOIN addr d ON d.server_address_id = p.server_address_id
JOIN probe_sites st ON st.probe_site_id = p.probe_site_id
WHERE p.time_response_received IS NULL
ORDER BY d.owner_id, d.dns_name, p.time_request_sent, d.address_key
