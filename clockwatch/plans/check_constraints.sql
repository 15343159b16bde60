-- Violations of the registry's keys, foreign keys and not-null rules.
SELECT 'monitored_servers' AS table_name, 'primary_key:server_id' AS rule, CAST(server_id AS VARCHAR) AS key, count(*) AS n_rows
FROM monitored_servers WHERE server_id IS NOT NULL GROUP BY server_id HAVING count(*) > 1
UNION ALL
SELECT 'server_addresses', 'primary_key:server_address_id', CAST(server_address_id AS VARCHAR), count(*)
FROM server_addresses WHERE server_address_id IS NOT NULL GROUP BY server_address_id HAVING count(*) > 1
UNION ALL
SELECT 'probe_sites', 'primary_key:probe_site_id', CAST(probe_site_id AS VARCHAR), count(*)
FROM probe_sites WHERE probe_site_id IS NOT NULL GROUP BY probe_site_id HAVING count(*) > 1
UNION ALL
SELECT 'service_probes', 'primary_key:probe_attempt_id', CAST(probe_attempt_id AS VARCHAR), count(*)
FROM service_probes WHERE probe_attempt_id IS NOT NULL GROUP BY probe_attempt_id HAVING count(*) > 1
UNION ALL
SELECT 'monitored_servers', 'unique:dns_name', dns_name, count(*)
FROM monitored_servers WHERE dns_name IS NOT NULL GROUP BY dns_name HAVING count(*) > 1
UNION ALL
SELECT 'server_addresses', 'unique:address', min(address), count(*)
FROM server_addresses WHERE address IS NOT NULL GROUP BY lower(address) HAVING count(*) > 1
UNION ALL
SELECT 'probe_sites', 'unique:site_location_id', site_location_id, count(*)
FROM probe_sites WHERE site_location_id IS NOT NULL GROUP BY site_location_id HAVING count(*) > 1
UNION ALL
SELECT 'server_addresses', 'foreign_key:server_id', CAST(a.server_id AS VARCHAR), count(*)
FROM server_addresses a WHERE a.server_id IS NOT NULL
  AND a.server_id NOT IN (SELECT server_id FROM monitored_servers WHERE server_id IS NOT NULL)
GROUP BY a.server_id
UNION ALL
SELECT 'service_probes', 'foreign_key:server_address_id', CAST(p.server_address_id AS VARCHAR), count(*)
FROM service_probes p WHERE p.server_address_id IS NOT NULL
  AND p.server_address_id NOT IN (SELECT server_address_id FROM server_addresses WHERE server_address_id IS NOT NULL)
GROUP BY p.server_address_id
UNION ALL
SELECT 'service_probes', 'foreign_key:probe_site_id', CAST(p.probe_site_id AS VARCHAR), count(*)
FROM service_probes p WHERE p.probe_site_id IS NOT NULL
  AND p.probe_site_id NOT IN (SELECT probe_site_id FROM probe_sites WHERE probe_site_id IS NOT NULL)
GROUP BY p.probe_site_id
UNION ALL
SELECT * FROM (
    SELECT 'monitored_servers', 'not_null:server_id', NULL, count(*) FILTER (WHERE server_id IS NULL) FROM monitored_servers
    UNION ALL SELECT 'monitored_servers', 'not_null:owner_id', NULL, count(*) FILTER (WHERE owner_id IS NULL) FROM monitored_servers
    UNION ALL SELECT 'monitored_servers', 'not_null:dns_name', NULL, count(*) FILTER (WHERE dns_name IS NULL) FROM monitored_servers
    UNION ALL SELECT 'server_addresses', 'not_null:server_address_id', NULL, count(*) FILTER (WHERE server_address_id IS NULL) FROM server_addresses
    UNION ALL SELECT 'server_addresses', 'not_null:server_id', NULL, count(*) FILTER (WHERE server_id IS NULL) FROM server_addresses
    UNION ALL SELECT 'server_addresses', 'not_null:address', NULL, count(*) FILTER (WHERE address IS NULL) FROM server_addresses
    UNION ALL SELECT 'probe_sites', 'not_null:probe_site_id', NULL, count(*) FILTER (WHERE probe_site_id IS NULL) FROM probe_sites
    UNION ALL SELECT 'probe_sites', 'not_null:site_location_id', NULL, count(*) FILTER (WHERE site_location_id IS NULL) FROM probe_sites
    UNION ALL SELECT 'service_probes', 'not_null:probe_attempt_id', NULL, count(*) FILTER (WHERE probe_attempt_id IS NULL) FROM service_probes
    UNION ALL SELECT 'service_probes', 'not_null:probe_site_id', NULL, count(*) FILTER (WHERE probe_site_id IS NULL) FROM service_probes
    UNION ALL SELECT 'service_probes', 'not_null:server_address_id', NULL, count(*) FILTER (WHERE server_address_id IS NULL) FROM service_probes
    UNION ALL SELECT 'service_probes', 'not_null:time_request_sent', NULL, count(*) FILTER (WHERE time_request_sent IS NULL) FROM service_probes
) AS nulls(table_name, rule, key, n_rows) WHERE n_rows > 0
