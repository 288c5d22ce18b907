-- Scores under the splits of seeds 42 to 51. Follows corpus_cte.
seeds AS (SELECT unnest(range(42, 52)) AS seed),
split AS (
  SELECT seed, w1, w2, w3, occurrences,
         CASE WHEN substr(md5(concat_ws(' ', CAST(seed AS VARCHAR), unit, w1, w2, w3)), 1, 1) < '8' THEN 0 ELSE 1 END AS f
  FROM cleaned CROSS JOIN seeds),
split_counts AS (
  SELECT seed, w1, w2, w3, CAST(sum(CASE WHEN f = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
         CAST(sum(CASE WHEN f = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1
  FROM split GROUP BY seed, w1, w2, w3),
class0 AS (SELECT seed, r0, count(*) AS n_r, sum(r1) AS t_r FROM split_counts GROUP BY seed, r0),
class1 AS (SELECT seed, r1, count(*) AS n_r, sum(r0) AS t_r FROM split_counts GROUP BY seed, r1),
total AS (SELECT CAST(coalesce(sum(occurrences), 0) AS DOUBLE) AS n FROM cleaned),
scored AS (
  SELECT seed, w1, w2, w3, CAST(a.t_r + b.t_r AS DOUBLE) / NULLIF(n * CAST(a.n_r + b.n_r AS DOUBLE), 0) AS prob
  FROM split_counts JOIN class0 a USING (seed, r0) JOIN class1 b USING (seed, r1) CROSS JOIN total),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY seed, w1, w2 ORDER BY prob DESC NULLS LAST, w3) AS rank FROM scored)
SELECT w1, w2, w3, min(prob) AS prob_min, max(prob) AS prob_max, avg(prob) AS prob_mean,
       CAST(count(*) FILTER (WHERE rank <= 5) AS BIGINT) AS n_top5
FROM placed GROUP BY w1, w2, w3
