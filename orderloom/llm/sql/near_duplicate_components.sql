WITH RECURSIVE texts AS MATERIALIZED (
  SELECT row_number() OVER () AS n, doc_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
shingles AS MATERIALIZED (
  SELECT DISTINCT n, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
  FROM (SELECT n, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
  WINDOW in_text AS (PARTITION BY n ORDER BY place)
  QUALIFY place = 0 OR place + 3 <= n_words
),
sizes AS (SELECT n, count(*) AS size FROM shingles GROUP BY n),
links AS MATERIALIZED (
  SELECT a, b
  FROM (SELECT one.n AS a, other.n AS b, count(*) AS common FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY ALL)
  JOIN sizes one ON one.n = a JOIN sizes other ON other.n = b
  WHERE 100 * common >= 90 * (one.size + other.size - common)
),
reached AS (SELECT n, n AS other FROM texts UNION SELECT n, b FROM reached JOIN links ON a = other)
SELECT own.doc_id, coalesce(size, 0) AS n_shingles, min(relative.doc_id) AS component_id, count(*) AS component_size
FROM reached JOIN texts own USING (n) LEFT JOIN sizes USING (n) JOIN texts relative ON relative.n = other
GROUP BY own.n, own.doc_id, size
