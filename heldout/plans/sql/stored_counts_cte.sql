-- Parsing and merging of stored counts lines (count_lines).
parsed_counts AS (
  SELECT path, line,
         regexp_extract(line, '^([^ \t]+) ([^ \t]+) ([^ \t]+)\t([0-9]+) ([0-9]+)$', 1) AS w1,
         regexp_extract(line, '^([^ \t]+) ([^ \t]+) ([^ \t]+)\t([0-9]+) ([0-9]+)$', 2) AS w2,
         regexp_extract(line, '^([^ \t]+) ([^ \t]+) ([^ \t]+)\t([0-9]+) ([0-9]+)$', 3) AS w3,
         TRY_CAST(regexp_extract(line, '^([^ \t]+) ([^ \t]+) ([^ \t]+)\t([0-9]+) ([0-9]+)$', 4) AS BIGINT) AS r0,
         TRY_CAST(regexp_extract(line, '^([^ \t]+) ([^ \t]+) ([^ \t]+)\t([0-9]+) ([0-9]+)$', 5) AS BIGINT) AS r1
  FROM count_lines
  WHERE regexp_full_match(line, '([^ \t]+) ([^ \t]+) ([^ \t]+)\t([0-9]+) ([0-9]+)')),
stored_rows AS (
  SELECT * FROM parsed_counts WHERE r0 IS NOT NULL AND r1 IS NOT NULL),
stored AS (
  SELECT w1, w2, w3, CAST(sum(r0) AS BIGINT) AS r0, CAST(sum(r1) AS BIGINT) AS r1
  FROM stored_rows GROUP BY w1, w2, w3)
