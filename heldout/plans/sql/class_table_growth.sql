-- Class table, trigrams and occurrences of the corpus as it stood at each landing time. Follows corpus_cte.
times AS (SELECT DISTINCT landed_at AS t FROM gram_lines),
then_counts AS (
  SELECT t, w1, w2, w3,
         sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END) AS r0, sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END) AS r1
  FROM times JOIN folded ON landed_at <= t GROUP BY t, w1, w2, w3),
then_sizes AS (
  SELECT t, count(DISTINCT r0) AS c0, count(DISTINCT r1) AS c1, count(*) AS n_trigrams, sum(r0 + r1) AS n
  FROM then_counts GROUP BY t)
SELECT t AS landed_at, fold, CAST(coalesce(CASE WHEN fold = 0 THEN c0 ELSE c1 END, 0) AS BIGINT) AS n_classes,
       CAST(coalesce(n_trigrams, 0) AS BIGINT) AS n_trigrams, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM times LEFT JOIN then_sizes USING (t) CROSS JOIN (VALUES (0), (1)) f(fold)
