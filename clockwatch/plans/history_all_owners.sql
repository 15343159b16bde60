-- Every owner's probes of the week before 2026-06-01 in display form.
WITH addr AS ({address_order})
SELECT
    d.owner_id,
    d.dns_name,
    d.address,
    st.site_location_id AS probe_site,
    CASE WHEN epoch_us(p.time_request_sent) % 1000000 = 0
         THEN strftime(timezone('UTC', p.time_request_sent), '%Y-%m-%dT%H:%M:%S')
         ELSE strftime(timezone('UTC', p.time_request_sent), '%Y-%m-%dT%H:%M:%S.%f') END || '+00:00' AS request_sent,
    CASE WHEN p.time_response_received IS NULL THEN NULL
         WHEN epoch_us(p.time_response_received) % 1000000 = 0
         THEN strftime(timezone('UTC', p.time_response_received), '%Y-%m-%dT%H:%M:%S') || '+00:00'
         ELSE strftime(timezone('UTC', p.time_response_received), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS response_received,
    CASE WHEN p.time_response_received IS NOT NULL THEN p.round_trip_us / 1e6 END AS round_trip_time_secs,
    CASE WHEN p.time_response_received IS NOT NULL THEN p.utc_offset_us / 1e6 END AS local_remote_utc_offset_secs
FROM service_probes p
JOIN addr d ON d.server_address_id = p.server_address_id
JOIN probe_sites st ON st.probe_site_id = p.probe_site_id
WHERE p.time_request_sent >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 604800 SECOND
