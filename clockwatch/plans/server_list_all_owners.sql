-- Every owner's servers having an address, addresses in address order.
WITH addr AS ({address_order}),
distinct_addresses AS (SELECT DISTINCT server_id, address, address_key FROM addr)
SELECT s.owner_id, s.dns_name, s.display_name, s.display_description, s.display_location, s.notes,
       list(a.address ORDER BY a.address_key) AS server_addresses
FROM monitored_servers s
JOIN distinct_addresses a ON a.server_id = s.server_id
GROUP BY s.server_id, s.owner_id, s.dns_name, s.display_name, s.display_description, s.display_location, s.notes
