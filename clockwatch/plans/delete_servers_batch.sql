-- Delete requests by exact name: the lowest request per server deletes it,
-- with its addresses and the probes of those addresses.
WITH matched AS (
    SELECT r.request_seq, s.server_id
    FROM delete_requests r JOIN monitored_servers s ON s.dns_name = r.dns_name
),
first_request AS (
    SELECT server_id, min(request_seq) AS request_seq FROM matched GROUP BY server_id
),
counts AS (
    SELECT f.server_id,
           count(DISTINCT a.server_address_id) AS n_addresses,
           count(p.probe_attempt_id) AS n_probes
    FROM first_request f
    LEFT JOIN server_addresses a ON a.server_id = f.server_id
    LEFT JOIN service_probes p ON p.server_address_id = a.server_address_id
    GROUP BY f.server_id
)
SELECT r.request_seq, r.dns_name, f.server_id IS NOT NULL AS deleted, f.server_id,
       coalesce(c.n_addresses, 0) AS n_addresses, coalesce(c.n_probes, 0) AS n_probes
FROM delete_requests r
LEFT JOIN first_request f ON f.request_seq = r.request_seq
LEFT JOIN counts c ON c.server_id = f.server_id
