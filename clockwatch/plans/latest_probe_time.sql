-- Latest send time per site id present in the probe table.
SELECT probe_site_id, timezone('UTC', max(time_request_sent)) AS latest_request_sent
FROM service_probes
GROUP BY probe_site_id
ORDER BY probe_site_id
