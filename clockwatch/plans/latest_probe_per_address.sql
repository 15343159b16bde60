-- Each address's newest joined probe, ties to the larger attempt id.
WITH addr AS ({address_order}),
joined AS (
    SELECT d.owner_id, d.dns_name, d.address, p.probe_attempt_id, st.site_location_id AS probe_site,
           p.time_request_sent, p.time_response_received, p.round_trip_us, p.utc_offset_us,
           row_number() OVER (PARTITION BY p.server_address_id
                              ORDER BY p.time_request_sent DESC, p.probe_attempt_id DESC) AS rn
    FROM service_probes p
    JOIN addr d ON d.server_address_id = p.server_address_id
    JOIN probe_sites st ON st.probe_site_id = p.probe_site_id
)
SELECT owner_id, dns_name, address, probe_attempt_id, probe_site,
       timezone('UTC', time_request_sent) AS time_request_sent,
       timezone('UTC', time_response_received) AS time_response_received,
       round_trip_us, utc_offset_us
FROM joined WHERE rn = 1
