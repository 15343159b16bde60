-- Stored probes whose key an earlier stored probe has too.
SELECT probe_attempt_id, probe_key, kept_attempt_id
FROM (
  SELECT probe_attempt_id, probe_key, min(probe_attempt_id) OVER (PARTITION BY probe_key) AS kept_attempt_id
  FROM service_probes JOIN probe_keys USING (probe_attempt_id)
  WHERE probe_key IS NOT NULL
)
WHERE probe_attempt_id <> kept_attempt_id
