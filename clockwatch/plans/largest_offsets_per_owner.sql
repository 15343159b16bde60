-- Each owner's 20 probes with the largest offset magnitude, ties to the larger attempt id.
WITH addr AS ({address_order}),
ranked AS (
    SELECT d.owner_id, p.probe_attempt_id, st.site_location_id AS probe_site, d.dns_name, d.address,
           p.time_request_sent, p.utc_offset_us,
           row_number() OVER (PARTITION BY d.owner_id
                              ORDER BY abs(p.utc_offset_us) DESC, p.probe_attempt_id DESC) AS rank
    FROM service_probes p
    JOIN addr d ON d.server_address_id = p.server_address_id
    JOIN probe_sites st ON st.probe_site_id = p.probe_site_id
    WHERE p.utc_offset_us IS NOT NULL
)
SELECT owner_id, CAST(rank AS INTEGER) AS rank, probe_attempt_id, probe_site, dns_name, address,
       timezone('UTC', time_request_sent) AS time_request_sent, utc_offset_us
FROM ranked WHERE rank <= 20
