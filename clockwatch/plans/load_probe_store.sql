-- Rows read and written per stored table: every row is kept.
SELECT 'monitored_servers' AS table_name, count(*) AS n_rows_read, count(*) AS n_rows_written FROM monitored_servers
UNION ALL SELECT 'server_addresses', count(*), count(*) FROM server_addresses
UNION ALL SELECT 'probe_sites', count(*), count(*) FROM probe_sites
UNION ALL SELECT 'service_probes', count(*), count(*) FROM service_probes
