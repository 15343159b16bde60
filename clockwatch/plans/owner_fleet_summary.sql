-- Per owner: servers, servers without an address, IPv4 and IPv6 addresses.
SELECT s.owner_id,
       count(DISTINCT s.server_id) AS n_servers,
       count(DISTINCT s.server_id) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM server_addresses x WHERE x.server_id = s.server_id)) AS n_without_address,
       count(a.server_address_id) FILTER (WHERE a.address NOT LIKE '%:%') AS n_ipv4,
       count(a.server_address_id) FILTER (WHERE a.address LIKE '%:%') AS n_ipv6
FROM monitored_servers s
LEFT JOIN server_addresses a ON a.server_id = s.server_id
GROUP BY s.owner_id
