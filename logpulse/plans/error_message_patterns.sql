-- ERROR messages by first line, with ids and numbers replaced.
SELECT trim(regexp_replace(regexp_replace(split_part(text, chr(10), 1), '[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}', '<id>', 'g'), '[0-9]+', '<n>', 'g'), ' ' || chr(9) || chr(13)) AS pattern,
       count(*) AS rows, count(DISTINCT host) AS hosts, min(received) AS first_received, max(received) AS last_received
FROM log_items WHERE level = 'ERROR' GROUP BY 1
