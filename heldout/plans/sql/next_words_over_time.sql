-- Likeliest next words in each century, scored by itself. Follows corpus_cte.
dated AS (
  SELECT *, TRY_CAST(unit AS INTEGER) // 100 * 100 AS period FROM folded
  WHERE regexp_full_match(unit, '[0-9]+') AND TRY_CAST(unit AS INTEGER) IS NOT NULL),
period_counts AS (
  SELECT period, w1, w2, w3, CAST(sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
         CAST(sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1
  FROM dated GROUP BY period, w1, w2, w3),
class0 AS (SELECT period, r0, count(*) AS n_r, sum(r1) AS t_r FROM period_counts GROUP BY period, r0),
class1 AS (SELECT period, r1, count(*) AS n_r, sum(r0) AS t_r FROM period_counts GROUP BY period, r1),
totals AS (SELECT period, CAST(sum(r0 + r1) AS DOUBLE) AS n FROM period_counts GROUP BY period),
scored AS (
  SELECT period, w1, w2, w3, CAST(a.t_r + b.t_r AS DOUBLE) / NULLIF(n * CAST(a.n_r + b.n_r AS DOUBLE), 0) AS prob
  FROM period_counts JOIN class0 a USING (period, r0) JOIN class1 b USING (period, r1) JOIN totals USING (period)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY period, w1, w2 ORDER BY prob DESC NULLS LAST, w3) AS rank,
         count(*) OVER (PARTITION BY period, w1, w2) AS n_next
  FROM scored)
SELECT period, w1, w2, w3 AS next_word, prob, n_next, lag(w3) OVER (PARTITION BY w1, w2 ORDER BY period) AS previous_word
FROM placed WHERE rank = 1
