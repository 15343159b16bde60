-- Daily summaries of the probes sent more than 30 days before the report time.
SELECT server_address_id, probe_site_id, probe_date, count(*) AS n_probes,
       count(*) - count(time_response_received) AS n_unanswered,
       count(utc_offset_us) FILTER (time_response_received IS NOT NULL) AS n_offsets,
       sum(utc_offset_us) FILTER (time_response_received IS NOT NULL)::BIGINT AS sum_offset_us,
       min(utc_offset_us) FILTER (time_response_received IS NOT NULL) AS min_offset_us,
       max(utc_offset_us) FILTER (time_response_received IS NOT NULL) AS max_offset_us,
       count(round_trip_us) FILTER (time_response_received IS NOT NULL) AS n_round_trips,
       sum(round_trip_us) FILTER (time_response_received IS NOT NULL)::BIGINT AS sum_round_trip_us,
       min(round_trip_us) FILTER (time_response_received IS NOT NULL) AS min_round_trip_us,
       max(round_trip_us) FILTER (time_response_received IS NOT NULL) AS max_round_trip_us
FROM service_probes
WHERE probe_date < DATE '2026-05-02'
GROUP BY server_address_id, probe_site_id, probe_date
