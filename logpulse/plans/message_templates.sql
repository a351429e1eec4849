-- Messages by the words of their first line that at least 0.5% of all rows share at the same place of as many words.
WITH lines AS (
  SELECT row_number() OVER () AS id, level, received, text,
         list_filter(regexp_split_to_array(split_part(text, chr(10), 1), '[ \t\r]+'), lambda w: w <> '') AS words
  FROM log_items
), placed AS (
  SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lines
), known AS (
  SELECT n, place, word FROM placed GROUP BY ALL HAVING count(*) * 1000 >= 5 * (SELECT count(*) FROM log_items)
), templates AS (
  SELECT id, string_agg(CASE WHEN k.word IS NULL THEN '<*>' ELSE p.word END, ' ' ORDER BY p.place) AS template
  FROM placed p LEFT JOIN known k ON p.n = k.n AND p.place = k.place AND p.word = k.word GROUP BY id
)
SELECT CASE WHEN text IS NOT NULL THEN coalesce(template, '') END AS template, count(*) AS rows,
       count(*) FILTER (WHERE level = 'ERROR') AS errors, min(received) AS first_received, max(received) AS last_received
FROM lines l LEFT JOIN templates t ON l.id = t.id GROUP BY 1
