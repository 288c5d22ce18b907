-- The first cleaning rule each raw corpus line fails, or 'kept', with its readable count.
split_lines AS (
  SELECT seq_key, line, shard, landed_at, string_split(line, chr(9)) AS f FROM gram_lines),
tokened AS (
  SELECT *, string_split(rtrim(f[1], ' '), ' ') AS tok,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS cnt
  FROM split_lines),
outcomes AS (
  SELECT seq_key, line, shard, landed_at, cnt,
         CASE WHEN regexp_full_match(line, '\t*') THEN 'blank'
              WHEN len(tok) <> 3 THEN 'arity'
              WHEN NOT regexp_full_match(tok[1] || tok[2] || tok[3], '[\x{05D0}-\x{05EA}]*') THEN 'alphabet'
              WHEN cnt IS NULL THEN 'bad_count'
              ELSE 'kept' END AS reason
  FROM tokened),
reason_list AS (
  SELECT * FROM (VALUES ('blank'), ('arity'), ('alphabet'), ('bad_count'), ('kept')) v(reason))
