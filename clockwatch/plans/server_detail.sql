-- Server 1's name: owner, name, metadata and each address (null when none).
SELECT s.owner_id, s.dns_name, s.display_name, s.display_description, s.display_location, s.notes, a.address
FROM monitored_servers s
LEFT JOIN server_addresses a ON a.server_id = s.server_id
WHERE s.dns_name = (SELECT dns_name FROM monitored_servers WHERE server_id = 1)
