-- Outcomes of the records of 2008 under a model of all other records. Follows corpus_cte, whose counts are replaced.
trained AS (SELECT * FROM folded WHERE unit IS DISTINCT FROM '2008'),
tested AS (SELECT * FROM folded WHERE unit = '2008'),
counts AS (
  SELECT w1, w2, w3,
         CAST(sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
         CAST(sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1
  FROM trained GROUP BY w1, w2, w3)
