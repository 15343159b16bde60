-- Unbroken runs of unanswered probes per address, numbered by the answered probes before them.
WITH ordered AS (
  SELECT p.*, s.owner_id, s.dns_name, a.address,
         count(time_response_received) OVER w AS run,
         lead(time_request_sent) OVER w AS next_sent
  FROM service_probes AS p
  JOIN server_addresses AS a USING (server_address_id)
  JOIN monitored_servers AS s USING (server_id)
  JOIN probe_sites USING (probe_site_id)
  WINDOW w AS (PARTITION BY server_address_id ORDER BY time_request_sent, probe_attempt_id)
)
SELECT owner_id, dns_name, server_address_id, address,
       arg_min(probe_attempt_id, (time_request_sent, probe_attempt_id)) AS first_attempt_id,
       min(time_request_sent) AS started_at, max(time_request_sent) AS last_lost_at,
       arg_max(struct_pack(v := next_sent), (time_request_sent, probe_attempt_id)).v AS ended_at,
       count(*) AS n_probes, count(DISTINCT probe_site_id) AS n_sites
FROM ordered
WHERE time_response_received IS NULL
GROUP BY owner_id, dns_name, server_address_id, address, run
