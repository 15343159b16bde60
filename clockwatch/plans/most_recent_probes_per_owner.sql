-- Each owner's 20 newest joined probes, seconds field of the durations.
WITH addr AS ({address_order}),
ranked AS (
    SELECT d.owner_id, p.probe_attempt_id, p.time_request_sent, st.site_location_id AS probe_site,
           d.dns_name, d.address, p.utc_offset_us, p.round_trip_us,
           row_number() OVER (PARTITION BY d.owner_id
                              ORDER BY p.time_request_sent DESC, p.probe_attempt_id DESC) AS rank
    FROM service_probes p
    JOIN addr d ON d.server_address_id = p.server_address_id
    JOIN probe_sites st ON st.probe_site_id = p.probe_site_id
)
SELECT owner_id, CAST(rank AS INTEGER) AS rank, probe_attempt_id,
       timezone('UTC', time_request_sent) AS time_request_sent, probe_site, dns_name, address,
       (utc_offset_us % 60000000) / 1e6 AS utc_offset, (round_trip_us % 60000000) / 1e6 AS round_trip
FROM ranked WHERE rank <= 20
