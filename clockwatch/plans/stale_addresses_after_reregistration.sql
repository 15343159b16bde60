-- Addresses deleted with a server that is registered again, and the probes that still name them.
SELECT d.server_address_id AS old_address_id, d.server_id AS old_server_id, d.dns_name, d.address,
       s.server_id AS new_server_id,
       (SELECT min(a.server_address_id) FROM server_addresses AS a
        WHERE a.server_id = s.server_id AND a.address = d.address) AS new_address_id,
       p.n_probes, p.last_request_sent
FROM deleted_addresses AS d
JOIN monitored_servers AS s ON s.dns_name = d.dns_name AND s.server_id <> d.server_id
JOIN (
  SELECT server_address_id, count(*) AS n_probes, max(time_request_sent) AS last_request_sent
  FROM service_probes GROUP BY server_address_id
) AS p USING (server_address_id)
WHERE d.server_address_id NOT IN (SELECT server_address_id FROM server_addresses)
