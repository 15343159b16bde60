-- Every joined probe with its signed offset, per owner by offset magnitude, nulls last.
WITH addr AS ({address_order})
SELECT d.owner_id AS server_owner, st.site_location_id AS probe_site, d.dns_name, d.address,
       timezone('UTC', p.time_request_sent) AS time_request_sent, p.utc_offset_us
FROM service_probes p
JOIN addr d ON d.server_address_id = p.server_address_id
JOIN probe_sites st ON st.probe_site_id = p.probe_site_id
ORDER BY d.owner_id, abs(p.utc_offset_us) NULLS LAST, d.dns_name, d.address_key, p.time_request_sent
