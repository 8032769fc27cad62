-- Every document is taken through every order of the five filters, one by one.
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
failures AS (
  SELECT t.doc_id, part,
         coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         {'A': len(words) < 200,
          'B': 100 * len(list_distinct(words)) < 50 * len(words),
          'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
          'D': regexp_matches(text, '[#$%&*|]'),
          'E': t.doc_id > min(t.doc_id) OVER (PARTITION BY text)} AS f
  FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id),
long AS (
  SELECT doc_id, part, good, toxic,
         list_filter(['A', 'B', 'C', 'D', 'E'], lambda x: CASE x WHEN 'A' THEN f.A WHEN 'B' THEN f.B WHEN 'C' THEN f.C WHEN 'D' THEN f.D ELSE f.E END) AS failed
  FROM failures),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, CAST(unnest(range(1, 6)) AS INTEGER) AS step FROM orders),
counted AS (
  SELECT part, failed, good, toxic, count(*) AS n FROM long GROUP BY ALL),
walked AS (
  SELECT part, filter_order, step, filter_order[step] AS letter, failed, good, toxic, n,
         list_contains(failed, filter_order[step]) AS fails,
         len(list_filter(failed, lambda x: strpos(filter_order, x) < step)) > 0 AS gone
  FROM counted, steps),
figures AS (
  SELECT part, filter_order, step, letter,
         coalesce(sum(n) FILTER (NOT gone AND NOT fails), 0) AS kept,
         coalesce(sum(n) FILTER (NOT gone AND fails), 0) AS removed,
         coalesce(sum(n) FILTER (gone AND fails), 0) AS redundant,
         coalesce(sum(n) FILTER (fails AND len(failed) = 1), 0) AS unique_fails,
         coalesce(sum(n) FILTER (NOT gone AND fails AND good), 0) AS good_lost,
         coalesce(sum(n) FILTER (NOT gone AND fails AND toxic), 0) AS toxic_lost
  FROM walked GROUP BY ALL)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM figures
