-- Servers named under the reserved .test domain, with their address and probe counts.
SELECT s.server_id, s.dns_name,
       count(DISTINCT a.server_address_id) AS n_addresses,
       count(p.probe_attempt_id) AS n_probes
FROM monitored_servers s
LEFT JOIN server_addresses a ON a.server_id = s.server_id
LEFT JOIN service_probes p ON p.server_address_id = a.server_address_id
WHERE s.dns_name LIKE '%.test'
GROUP BY s.server_id, s.dns_name
