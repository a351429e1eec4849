-- Registered hosts sending after their retirement.
SELECT h.host, h.retired, count(*) AS rows, min(i.received) AS first_received, max(i.received) AS last_received
FROM hosts h JOIN log_items i ON i.host = h.host
WHERE h.retired IS NOT NULL AND i.received > h.retired
GROUP BY h.host, h.retired
