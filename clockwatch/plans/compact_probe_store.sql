-- Every stored probe, unchanged.
SELECT probe_attempt_id, probe_site_id, server_address_id,
       timezone('UTC', time_request_sent) AS time_request_sent,
       timezone('UTC', time_response_received) AS time_response_received,
       round_trip_us, utc_offset_us, probe_date
FROM service_probes
