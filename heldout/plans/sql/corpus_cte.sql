-- Cleaning, folds and counts of the landed corpus lines (gram_lines), seed 42.
parsed AS (
  SELECT seq_key, line, shard, landed_at, string_split(line, chr(9)) AS f
  FROM gram_lines
  WHERE NOT regexp_full_match(line, '\t*')),
records AS (
  SELECT seq_key, line, shard, landed_at,
         f[1] AS ngram, f[2] AS unit,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS occurrences,
         string_split(rtrim(f[1], ' '), ' ') AS tok
  FROM parsed),
trigrams AS (
  SELECT seq_key, line, shard, landed_at, tok[1] AS w1, tok[2] AS w2, tok[3] AS w3, unit, occurrences
  FROM records WHERE len(tok) = 3),
alphabet AS (
  SELECT * FROM trigrams WHERE regexp_full_match(w1 || w2 || w3, '[\x{05D0}-\x{05EA}]*')),
cleaned AS (
  SELECT * FROM alphabet WHERE occurrences IS NOT NULL),
folded AS (
  SELECT *, CASE WHEN substr(md5(concat_ws(' ', '42', unit, w1, w2, w3)), 1, 1) < '8' THEN 0 ELSE 1 END AS fold
  FROM cleaned),
counts AS (
  SELECT w1, w2, w3,
         CAST(sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
         CAST(sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1
  FROM folded GROUP BY w1, w2, w3)
