WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS n, is_item, id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
runs AS MATERIALIZED (
  SELECT n, is_item, id, n_words, place,
         list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
  FROM (SELECT n, is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts)
),
windows AS MATERIALIZED (
  SELECT id::VARCHAR AS item_id, len(run) AS width, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
),
hit_words AS (
  SELECT n, item_id, unnest(range(place, place + width)) AS word
  FROM (SELECT n, place, run[:width] AS run FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(run)
        WHERE NOT is_item)
  JOIN windows USING (run)
),
hits AS (
  SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hit_words GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.n = texts.n
WHERE NOT is_item
