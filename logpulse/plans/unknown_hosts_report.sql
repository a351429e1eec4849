-- Host values not in the registry, with volume, arrival range and the registry host they fold to.
WITH per_host AS (
  SELECT host, count(*) AS rows, min(received) AS first_received, max(received) AS last_received
  FROM log_items GROUP BY host
), folded AS (
  SELECT lower(host) AS k, min(host) AS registry_match FROM hosts GROUP BY lower(host)
)
SELECT p.host, p.rows, p.first_received, p.last_received, f.registry_match
FROM per_host p LEFT JOIN folded f ON lower(trim(p.host)) = f.k
WHERE p.host IS NULL OR p.host NOT IN (SELECT host FROM hosts WHERE host IS NOT NULL)
