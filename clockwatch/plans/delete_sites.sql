-- Every site, with the number of probes that name it.
SELECT s.probe_site_id, s.site_location_id, count(p.probe_attempt_id) AS n_probes
FROM probe_sites s
LEFT JOIN service_probes p ON p.probe_site_id = s.probe_site_id
GROUP BY s.probe_site_id, s.site_location_id
