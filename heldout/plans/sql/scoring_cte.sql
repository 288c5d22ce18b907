-- Deleted estimation over a CTE named counts (w1, w2, w3, r0, r1).
by_fold AS (
  SELECT w1, w2, w3, 0 AS fold, r0 AS r, r1 AS r_other FROM counts
  UNION ALL SELECT w1, w2, w3, 1 AS fold, r1 AS r, r0 AS r_other FROM counts),
stats AS (
  SELECT fold, r, count(*) AS n_r, CAST(sum(r_other) AS BIGINT) AS t_r FROM by_fold GROUP BY fold, r),
joined AS (
  SELECT b.w1, b.w2, b.w3, b.fold, s.n_r, s.t_r FROM by_fold b JOIN stats s USING (fold, r)),
pooled AS (
  SELECT w1, w2, w3, CAST(sum(n_r) AS BIGINT) AS n_sum, CAST(sum(t_r) AS BIGINT) AS t_sum
  FROM joined GROUP BY w1, w2, w3),
total AS (
  SELECT CAST(coalesce(sum(r0 + r1), 0) AS BIGINT) AS n FROM counts),
model AS (
  SELECT w1, w2, w3,
         CAST(t_sum AS DOUBLE) / NULLIF(CAST(n AS DOUBLE) * CAST(n_sum AS DOUBLE), 0) AS prob
  FROM pooled CROSS JOIN total)
