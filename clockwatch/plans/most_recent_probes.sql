-- The 20 newest joined probes; durations keep only their seconds field.
WITH addr AS ({address_order})
SELECT timezone('UTC', p.time_request_sent) AS time_request_sent, st.site_location_id AS probe_site,
       d.dns_name, d.address,
       (p.utc_offset_us % 60000000) / 1e6 AS utc_offset,
       (p.round_trip_us % 60000000) / 1e6 AS round_trip
FROM service_probes p
JOIN addr d ON d.server_address_id = p.server_address_id
JOIN probe_sites st ON st.probe_site_id = p.probe_site_id
ORDER BY p.time_request_sent DESC, p.probe_attempt_id DESC
LIMIT 20
