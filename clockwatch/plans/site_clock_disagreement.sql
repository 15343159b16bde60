-- Per address and hour, the sites with the lowest and highest median clock offset.
WITH by_site AS (
  SELECT server_address_id, address, date_trunc('hour', time_request_sent) AS hour, site_location_id AS site,
         median(utc_offset_us) AS site_offset, count(*) AS n
  FROM service_probes JOIN server_addresses USING (server_address_id) JOIN probe_sites USING (probe_site_id)
  WHERE time_response_received IS NOT NULL AND utc_offset_us IS NOT NULL
  GROUP BY ALL
)
SELECT server_address_id, address, hour, count(*) AS n_sites, sum(n)::BIGINT AS n_probes,
       list(site ORDER BY site_offset, site)[1] AS lowest_site, min(site_offset) AS lowest_offset_us,
       list(site ORDER BY site_offset DESC, site)[1] AS highest_site, max(site_offset) AS highest_offset_us,
       max(site_offset) - min(site_offset) AS spread_us
FROM by_site
GROUP BY server_address_id, address, hour
HAVING count(*) > 1
