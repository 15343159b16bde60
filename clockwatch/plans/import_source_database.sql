-- Every probe with its server, as the import must give it back from the exported texts.
SELECT p.probe_attempt_id, p.probe_site_id, p.server_address_id, p.time_request_sent, p.time_response_received,
       p.round_trip_us, p.utc_offset_us, p.probe_date, s.owner_id, s.dns_name,
       CASE WHEN s.server_id IS NOT NULL THEN a.address END AS address
FROM service_probes AS p
LEFT JOIN server_addresses AS a USING (server_address_id)
LEFT JOIN monitored_servers AS s USING (server_id)
