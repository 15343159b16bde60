-- Per existing site and UTC day: probes sent and probes without a response.
SELECT st.site_location_id AS probe_site, p.probe_date,
       count(*) AS n_probes, count(*) FILTER (WHERE p.time_response_received IS NULL) AS n_unanswered
FROM service_probes p
JOIN probe_sites st ON st.probe_site_id = p.probe_site_id
GROUP BY st.site_location_id, p.probe_date
