-- Trigram records of raw documents and their counts (any Unicode letter), seed 42.
tok AS (
  SELECT doc_id, regexp_extract_all(text, '[^ \t\r\n]+') AS t FROM documents WHERE text IS NOT NULL),
pos AS (
  SELECT doc_id, unnest(t[1:len(t)-2]) AS w1, unnest(t[2:len(t)-1]) AS w2, unnest(t[3:len(t)]) AS w3
  FROM tok WHERE len(t) >= 3),
doc_records AS (
  SELECT w1, w2, w3, CAST(doc_id AS VARCHAR) AS unit, count(*) AS occurrences
  FROM pos GROUP BY w1, w2, w3, doc_id),
doc_kept AS (
  SELECT * FROM doc_records WHERE regexp_full_match(w1 || w2 || w3, '\p{L}*')),
doc_folded AS (
  SELECT *, CASE WHEN substr(md5(concat_ws(' ', '42', unit, w1, w2, w3)), 1, 1) < '8' THEN 0 ELSE 1 END AS fold
  FROM doc_kept),
counts AS (
  SELECT w1, w2, w3,
         CAST(sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
         CAST(sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1
  FROM doc_folded GROUP BY w1, w2, w3)
