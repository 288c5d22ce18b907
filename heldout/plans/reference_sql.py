"""Reference SQL (DuckDB dialect) stating what each job returns, for tests against Spark.

Each statement reads the input tables as views under their names (``gram_lines``,
``count_lines``, ``context_pairs``, ``documents``). Statements are assembled from
the CTE fragments in ``sql/``: cleaning and counting of the corpus, parsing of
stored counts, trigrams of documents, cleaning outcomes, and the deleted-estimation
scoring over any ``counts`` CTE.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def fragment(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def with_ctes(*names: str, select: str) -> str:
    return "WITH " + ",\n".join(fragment(n) for n in names) + "\n" + select.strip()


def corpus_sql(select: str) -> str:
    """Over the cleaned, folded and counted corpus, with the model."""
    return with_ctes("corpus_cte", "scoring_cte", select=select)


def stored_sql(select: str) -> str:
    """Over the merged stored counts, scored."""
    counts = "counts AS (SELECT * FROM stored)"
    return "WITH " + ",\n".join([fragment("stored_counts_cte"), counts, fragment("scoring_cte")]) + "\n" + select.strip()


def documents_sql(select: str) -> str:
    return with_ctes("documents_cte", "scoring_cte", select=select)


def outcomes_sql(select: str) -> str:
    return with_ctes("outcomes_cte", select=select)


RANKED = """
ranked AS (
  SELECT w1, w2, w3, prob,
         CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC NULLS LAST, w3) AS BIGINT) AS rank
  FROM model)
"""

# Counts lines, joined lines, pooled lines and statistics lines in their text layouts.
COUNTS_LINE = "w1 || ' ' || w2 || ' ' || w3 || chr(9) || CAST(r0 AS VARCHAR) || ' ' || CAST(r1 AS VARCHAR)"
POOLED_LINE = "w1 || ' ' || w2 || ' ' || w3 || chr(9) || CAST(n_sum AS VARCHAR) || ' ' || CAST(t_sum AS VARCHAR)"
JOINED_LINE = "w1 || ' ' || w2 || ' ' || w3 || chr(9) || CAST(n_r AS VARCHAR) || ' ' || CAST(t_r AS VARCHAR)"
STATS_LINE = (
    "'N_' || CAST(fold AS VARCHAR) || '_' || CAST(r AS VARCHAR) || chr(9) || CAST(n_r AS VARCHAR) || ' ' || CAST(t_r AS VARCHAR)"
)

# ---------------------------------------------------------------- cleaning

LOADED_RECORDS_SQL = corpus_sql("SELECT ngram, unit, occurrences FROM records")
THREE_WORD_RECORDS_SQL = corpus_sql("SELECT w1, w2, w3, unit, occurrences FROM trigrams")
ALPHABET_RECORDS_SQL = corpus_sql("SELECT w1, w2, w3, unit, occurrences FROM alphabet")
MALFORMED_LINES_SQL = corpus_sql(
    "SELECT seq_key, line, shard, landed_at FROM alphabet WHERE occurrences IS NULL"
)
OUTCOME_TOTALS_SQL = outcomes_sql(
    """
SELECT l.reason, CAST(count(o.reason) AS BIGINT) AS n_lines, CAST(coalesce(sum(o.cnt), 0) AS BIGINT) AS occurrences
FROM reason_list l LEFT JOIN outcomes o ON o.reason = l.reason
GROUP BY l.reason
"""
)
OUTCOMES_PER_DELIVERY_SQL = outcomes_sql(
    """
SELECT shard, landed_at, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE reason = 'kept') AS BIGINT) AS n_kept,
       CAST(count(*) FILTER (WHERE reason = 'bad_count') AS BIGINT) AS n_malformed,
       CAST(count(*) FILTER (WHERE reason NOT IN ('kept', 'bad_count')) AS BIGINT) AS n_rejected,
       CAST(coalesce(sum(cnt) FILTER (WHERE reason = 'kept'), 0) AS BIGINT) AS occurrences
FROM outcomes GROUP BY shard, landed_at
"""
)
TYPED_CORPUS_SQL = """
WITH s AS (SELECT seq_key, shard, landed_at, string_split(line, chr(9)) AS f
           FROM gram_lines WHERE NOT regexp_full_match(line, '\\t*'))
SELECT seq_key, shard, landed_at, f[1] AS ngram,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS page_count,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS volume_count
FROM s
"""

# ---------------------------------------------------------------- folds and counts

FOLDED_RECORDS_SQL = corpus_sql("SELECT w1, w2, w3, unit, occurrences, fold FROM folded")
CORPUS_TOTAL_SQL = corpus_sql("SELECT CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS n FROM cleaned")
FOLD_BALANCE_SQL = corpus_sql(
    """
, per AS (SELECT fold, w1, w2, w3, count(*) AS c, sum(occurrences) AS o FROM folded GROUP BY fold, w1, w2, w3),
agg AS (SELECT fold, sum(c) AS n_records, sum(o) AS occurrences, count(*) AS n_trigrams FROM per GROUP BY fold)
SELECT f.fold, CAST(coalesce(n_records, 0) AS BIGINT) AS n_records,
       CAST(coalesce(occurrences, 0) AS BIGINT) AS occurrences, CAST(coalesce(n_trigrams, 0) AS BIGINT) AS n_trigrams
FROM (VALUES (0), (1)) f(fold) LEFT JOIN agg USING (fold)
"""
)
CORPUS_COUNTS_SQL = corpus_sql("SELECT w1, w2, w3, r0, r1 FROM counts")
COUNTS_PER_DELIVERY_SQL = corpus_sql(
    """
SELECT shard, landed_at, w1, w2, w3,
       CAST(sum(CASE WHEN fold = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
       CAST(sum(CASE WHEN fold = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1
FROM folded GROUP BY shard, landed_at, w1, w2, w3
"""
)
CORPUS_CLASS_STATS_SQL = corpus_sql("SELECT fold, r, n_r, t_r FROM stats")
REPEATED_DELIVERIES_SQL = """
WITH held AS (SELECT DISTINCT shard, landed_at, seq_key, line FROM gram_lines),
per_record AS (SELECT shard, seq_key, line, count(*) AS held_by FROM held GROUP BY shard, seq_key, line),
per_shard AS (SELECT shard, min(held_by) AS min_held FROM per_record GROUP BY shard),
deliveries AS (
  SELECT shard, count(*) AS n_deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM (SELECT DISTINCT shard, landed_at FROM gram_lines) GROUP BY shard HAVING count(*) >= 2)
SELECT shard, CAST(n_deliveries AS BIGINT) AS n_deliveries, first_landed_at, last_landed_at,
       min_held = n_deliveries AS same_records
FROM deliveries JOIN per_shard USING (shard)
"""

# ---------------------------------------------------------------- the corpus model

CORPUS_MODEL_SQL = corpus_sql("SELECT w1, w2, w3, prob FROM model")
ORDERED_MODEL_SQL = corpus_sql(
    """
SELECT CAST(row_number() OVER (ORDER BY w1, w2, prob DESC NULLS LAST, w3) AS BIGINT) AS position, w1, w2, w3, prob
FROM model
"""
)
SCORE_CLASSES_SQL = corpus_sql(
    """
SELECT r0, r1, CAST(count(*) AS BIGINT) AS n_trigrams, any_value(n_sum) AS n_sum, any_value(t_sum) AS t_sum,
       any_value(prob) AS prob
FROM counts JOIN pooled USING (w1, w2, w3) JOIN model USING (w1, w2, w3)
GROUP BY r0, r1
"""
)
PAIR_FANOUT_SQL = corpus_sql(
    "SELECT w1, w2, CAST(count(*) AS BIGINT) AS n_next, sum(prob) AS prob_sum, max(prob) AS prob_max FROM model GROUP BY w1, w2"
)
TOP_NEXT_WORDS_SQL = corpus_sql(", " + RANKED + "SELECT w1, w2, w3, prob, rank FROM ranked WHERE rank <= 5")
PREDICTED_PAIRS_SQL = corpus_sql(
    ", "
    + RANKED
    + """
SELECT w1, w2, w3, prob, rank FROM ranked
WHERE rank <= 5 AND (w1, w2) IN (SELECT (w1, w2) FROM context_pairs WHERE w1 IS NOT NULL AND w2 IS NOT NULL)
"""
)
ANSWERS_SQL = corpus_sql(
    ", "
    + RANKED
    + """
SELECT c.request_id, m.rank, m.w3, m.prob
FROM context_pairs c JOIN ranked m ON c.w1 = m.w1 AND c.w2 = m.w2
WHERE m.rank <= coalesce(c.k, 5)
"""
)
UNANSWERED_SQL = corpus_sql(
    """
, pairs AS (SELECT DISTINCT w1, w2 FROM model)
SELECT c.request_id,
       CASE WHEN c.w1 IS NULL OR c.w2 IS NULL THEN 'null_word'
            WHEN c.k IS NOT NULL AND c.k <= 0 THEN 'bad_k'
            WHEN p.w1 IS NULL THEN 'unknown_pair' END AS reason
FROM context_pairs c LEFT JOIN pairs p ON c.w1 = p.w1 AND c.w2 = p.w2
WHERE c.w1 IS NULL OR c.w2 IS NULL OR (c.k IS NOT NULL AND c.k <= 0) OR p.w1 IS NULL
"""
)
BUSIEST_CONTEXTS_SQL = corpus_sql(
    ", "
    + RANKED
    + """
, fan AS (SELECT w1, w2, count(*) AS n_next FROM model GROUP BY w1, w2),
chosen AS (
  SELECT w1, w2, CAST(row_number() OVER (ORDER BY n_next DESC, w1, w2) AS BIGINT) AS pair_rank
  FROM fan ORDER BY n_next DESC, w1, w2 LIMIT 10)
SELECT c.pair_rank, r.w1, r.w2, r.w3, r.prob, r.rank
FROM ranked r JOIN chosen c ON r.w1 = c.w1 AND r.w2 = c.w2 WHERE r.rank <= 5
"""
)
MODEL_INVARIANTS_SQL = corpus_sql(
    """
SELECT (SELECT n FROM total) AS n,
       (SELECT CAST(coalesce(sum(r0), 0) AS BIGINT) FROM counts) AS sum_r0,
       (SELECT CAST(coalesce(sum(r1), 0) AS BIGINT) FROM counts) AS sum_r1,
       (SELECT CAST(coalesce(sum(t_r), 0) AS BIGINT) FROM stats) AS sum_t_r,
       (SELECT CAST(count(*) AS BIGINT) FROM counts) AS n_trigrams,
       (SELECT CAST(count(*) AS BIGINT) FROM stats) AS n_classes,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT w1, w2 FROM model)) AS n_pairs,
       (SELECT min(prob) FROM model) AS prob_min,
       (SELECT max(prob) FROM model) AS prob_max,
       (SELECT sum(prob) FROM model) AS prob_sum
"""
)
STAGE_VOLUMES_SQL = corpus_sql(
    f"""
, lines AS (
  SELECT 'counts' AS stage, {COUNTS_LINE} AS line FROM counts
  UNION ALL SELECT 'stats', {STATS_LINE} FROM stats
  UNION ALL SELECT 'joined', {JOINED_LINE} FROM joined
  UNION ALL SELECT 'pooled', {POOLED_LINE} FROM pooled
  UNION ALL SELECT 'total', CAST(n AS VARCHAR) FROM total),
stages AS (SELECT * FROM (VALUES ('counts'), ('stats'), ('joined'), ('pooled'), ('total')) v(stage))
SELECT s.stage, CAST(count(l.line) AS BIGINT) AS n_rows, CAST(coalesce(sum(strlen(l.line) + 1), 0) AS BIGINT) AS n_bytes
FROM stages s LEFT JOIN lines l USING (stage) GROUP BY s.stage
"""
)
COUNTS_TEXT_SQL = corpus_sql(f"SELECT {COUNTS_LINE} AS line FROM counts")
STATS_TEXT_SQL = corpus_sql(f"SELECT {STATS_LINE} AS line FROM stats")
POOLED_TEXT_SQL = corpus_sql(f"SELECT {POOLED_LINE} AS line FROM pooled")
JOINED_TEXT_SQL = corpus_sql(f"SELECT {JOINED_LINE} AS line FROM joined")
TOTAL_TEXT_SQL = corpus_sql("SELECT CAST(n AS VARCHAR) AS line FROM total")

# ---------------------------------------------------------------- stored counts

STORED_ROWS_SQL = stored_sql("SELECT path, w1, w2, w3, r0, r1 FROM stored_rows")
STORED_MERGED_SQL = stored_sql("SELECT w1, w2, w3, r0, r1 FROM stored")
STORED_UNPIVOT_SQL = stored_sql("SELECT w1, w2, w3, fold, r, r_other FROM by_fold")
STORED_CLASS_STATS_SQL = stored_sql("SELECT fold, r, n_r, t_r FROM stats")
STORED_JOINED_SQL = stored_sql("SELECT w1, w2, w3, fold, n_r, t_r FROM joined")
STORED_POOLED_SQL = stored_sql("SELECT w1, w2, w3, n_sum, t_sum FROM pooled")
STORED_POOLED_WITH_TOTAL_SQL = stored_sql("SELECT w1, w2, w3, n_sum, t_sum, n FROM pooled CROSS JOIN total")
STORED_MODEL_SQL = stored_sql("SELECT w1, w2, w3, prob FROM model")
COMBINED_MODEL_SQL = (
    "WITH "
    + fragment("corpus_cte").replace("counts AS (", "new_counts AS (")
    + ",\n"
    + fragment("stored_counts_cte")
    + """,
counts AS (
  SELECT w1, w2, w3, CAST(sum(r0) AS BIGINT) AS r0, CAST(sum(r1) AS BIGINT) AS r1
  FROM (SELECT * FROM stored UNION ALL SELECT * FROM new_counts) GROUP BY w1, w2, w3),
"""
    + fragment("scoring_cte")
    + "\nSELECT w1, w2, w3, prob FROM model"
)

# ---------------------------------------------------------------- documents

DOCUMENT_RECORDS_SQL = with_ctes(
    "documents_cte", select="SELECT w1 || ' ' || w2 || ' ' || w3 AS ngram, unit, occurrences FROM doc_records"
)
DOCUMENTS_MODEL_SQL = documents_sql("SELECT w1, w2, w3, prob FROM model")
DOCUMENTS_TOP_SQL = documents_sql(", " + RANKED + "SELECT w1, w2, w3, prob, rank FROM ranked WHERE rank <= 5")
DOCUMENTS_PROFILE_SQL = documents_sql(
    """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM doc_records) AS n_records,
       (SELECT CAST(count(*) AS BIGINT) FROM doc_kept) AS n_kept,
       (SELECT CAST(coalesce(sum(r0), 0) AS BIGINT) FROM counts) AS sum_r0,
       (SELECT CAST(coalesce(sum(r1), 0) AS BIGINT) FROM counts) AS sum_r1,
       (SELECT n FROM total) AS n,
       (SELECT CAST(count(*) AS BIGINT) FROM counts) AS n_trigrams,
       (SELECT CAST(count(*) AS BIGINT) FROM stats WHERE n_r > 0) AS n_classes,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT w1, w2 FROM model)) AS n_pairs,
       (SELECT CAST(count(DISTINCT prob) AS BIGINT) FROM model) AS n_scores,
       (SELECT sum(prob) FROM model) AS prob_sum
"""
)

# ---------------------------------------------------------------- deliveries and releases

CORRECTED_COUNTS_SQL = (
    """WITH latest AS (
  SELECT shard, seq_key, max(landed_at) AS landed_at, arg_max(line, landed_at) AS line FROM gram_lines GROUP BY shard, seq_key),
"""
    + fragment("corpus_cte").replace("FROM gram_lines", "FROM latest")
    + ",\n"
    + fragment("scoring_cte")
    + "\nSELECT w1, w2, w3, r0, r1, prob FROM counts JOIN model USING (w1, w2, w3)"
)
CLASS_GROWTH_SQL = "WITH " + fragment("corpus_cte") + ",\n" + fragment("class_table_growth")
SPLIT_SENSITIVITY_SQL = "WITH " + fragment("corpus_cte") + ",\n" + fragment("split_sensitivity")
ACCURACY_SQL = (
    "WITH "
    + ",\n".join([fragment("corpus_cte").replace("counts AS (", "all_counts AS ("), fragment("next_word_accuracy"), fragment("scoring_cte")])
    + ", "
    + RANKED
    + """
, outcomes AS (
  SELECT t.occurrences, CASE WHEN r.rank <= 5 THEN CAST(r.rank AS VARCHAR) WHEN r.rank IS NOT NULL THEN 'lower'
         WHEN p.w1 IS NOT NULL THEN 'unseen_word' ELSE 'unknown_pair' END AS outcome
  FROM tested t LEFT JOIN ranked r USING (w1, w2, w3) LEFT JOIN (SELECT DISTINCT w1, w2 FROM model) p ON p.w1 = t.w1 AND p.w2 = t.w2)
SELECT l.outcome, CAST(count(o.outcome) AS BIGINT) AS n_records, CAST(coalesce(sum(o.occurrences), 0) AS BIGINT) AS occurrences,
       coalesce(sum(o.occurrences), 0) / NULLIF(CAST((SELECT sum(occurrences) FROM tested) AS DOUBLE), 0) AS share
FROM (VALUES ('1'), ('2'), ('3'), ('4'), ('5'), ('lower'), ('unseen_word'), ('unknown_pair')) l(outcome)
LEFT JOIN outcomes o ON o.outcome = l.outcome GROUP BY l.outcome
"""
)
RELEASES_SQL = f"""
WITH old_model AS ({STORED_MODEL_SQL}), new_model AS ({CORPUS_MODEL_SQL}),
both_models AS (SELECT 'old' AS release, * FROM old_model UNION ALL SELECT 'new', * FROM new_model),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY release, w1, w2 ORDER BY prob DESC NULLS LAST, w3) AS rank FROM both_models),
firsts AS (
  SELECT w1, w2, max(w3) FILTER (WHERE release = 'old' AND rank = 1) AS old_next,
         max(w3) FILTER (WHERE release = 'new' AND rank = 1) AS new_next
  FROM ranked GROUP BY w1, w2),
shared AS (
  SELECT w1, w2, count(*) AS n FROM (
    SELECT w1, w2, w3 FROM ranked WHERE rank <= 5 GROUP BY w1, w2, w3 HAVING count(*) = 2) GROUP BY w1, w2)
SELECT f.w1, f.w2, old_next, new_next, CAST(coalesce(n, 0) AS BIGINT) AS n_common,
       CASE WHEN old_next IS NULL THEN 'added' WHEN new_next IS NULL THEN 'dropped'
            WHEN old_next = new_next THEN 'same' ELSE 'changed' END AS status
FROM firsts f LEFT JOIN shared s ON s.w1 = f.w1 AND s.w2 = f.w2
"""

# ---------------------------------------------------------------- suggestions


def shorter_context_sql(w1: str, w2: str) -> str:
    """The model over counts summed by the given context words."""
    counts = f"counts AS (SELECT {w1} AS w1, {w2} AS w2, w3, CAST(sum(r0) AS BIGINT) AS r0, CAST(sum(r1) AS BIGINT) AS r1 FROM all_counts GROUP BY ALL)"
    corpus = fragment("corpus_cte").replace("counts AS (", "all_counts AS (")
    return "WITH " + ",\n".join([corpus, counts, fragment("scoring_cte")]) + ", " + RANKED + "SELECT * FROM ranked"


BACKOFF_SQL = f"""
WITH two AS ({shorter_context_sql("w1", "w2")}), one AS ({shorter_context_sql("''", "w2")}), none AS ({shorter_context_sql("''", "''")}),
asked AS (
  SELECT request_id, c.w1, c.w2, coalesce(k, 5) AS k,
         CASE WHEN EXISTS (SELECT 1 FROM two WHERE two.w1 = c.w1 AND two.w2 = c.w2) THEN 2
              WHEN EXISTS (SELECT 1 FROM one WHERE one.w2 = c.w2) THEN 1 ELSE 0 END AS context_words
  FROM context_pairs c)
SELECT request_id, rank, context_words, w3, prob FROM asked a JOIN two m ON a.w1 = m.w1 AND a.w2 = m.w2 WHERE context_words = 2 AND rank <= k
UNION ALL
SELECT request_id, rank, context_words, w3, prob FROM asked a JOIN one m ON a.w2 = m.w2 WHERE context_words = 1 AND rank <= k
UNION ALL
SELECT request_id, rank, context_words, w3, prob FROM asked a JOIN none m ON rank <= k WHERE context_words = 0
"""
TYPING_SQL = corpus_sql(
    """
, typed AS (SELECT *, unnest(range(0, length(w3) + 1)) AS n_letters FROM model),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY w1, w2, n_letters, substring(w3, 1, n_letters) ORDER BY prob DESC NULLS LAST, w3) AS rank
  FROM typed),
suggested AS (SELECT w1, w2, w3, min(n_letters) AS n_letters, arg_min(rank, n_letters) AS rank FROM placed WHERE rank <= 5 GROUP BY w1, w2, w3)
SELECT w1, w2, w3, prob, CAST(n_letters AS INTEGER) AS n_letters, rank FROM model LEFT JOIN suggested USING (w1, w2, w3)
"""
)
PHRASES_SQL = f"""
WITH RECURSIVE following AS MATERIALIZED (SELECT w1, w2, w3 FROM ({TOP_NEXT_WORDS_SQL}) WHERE rank = 1),
phrases AS (
  SELECT w1, w2, [w1, w2] AS words, [{{'a': w1, 'b': w2}}] AS pairs FROM following
  WHERE (w1, w2) IN (SELECT (w1, w2) FROM context_pairs WHERE w1 IS NOT NULL AND w2 IS NOT NULL)
  UNION ALL
  SELECT p.w1, p.w2, list_append(words, f.w3), list_append(pairs, {{'a': f.w2, 'b': f.w3}})
  FROM phrases p JOIN following f ON f.w1 = words[-2] AND f.w2 = words[-1]
  WHERE NOT list_contains(pairs, {{'a': f.w2, 'b': f.w3}}))
SELECT w1, w2, array_to_string(arg_max(words, len(words)), ' ') AS phrase, CAST(max(len(words)) - 2 AS BIGINT) AS n_added
FROM phrases GROUP BY w1, w2
"""
OVER_TIME_SQL = "WITH " + fragment("corpus_cte") + ",\n" + fragment("next_words_over_time")


def reference_queries() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result SQL can state exactly."""
    return {
        "load_ngram_records": LOADED_RECORDS_SQL,
        "filter_arity": THREE_WORD_RECORDS_SQL,
        "filter_alphabet": ALPHABET_RECORDS_SQL,
        "quarantine_malformed_counts": MALFORMED_LINES_SQL,
        "rejection_report": OUTCOME_TOTALS_SQL,
        "rejection_by_delivery": OUTCOMES_PER_DELIVERY_SQL,
        "ingest_corpus_table": TYPED_CORPUS_SQL,
        "assign_folds": FOLDED_RECORDS_SQL,
        "corpus_total": CORPUS_TOTAL_SQL,
        "fold_balance": FOLD_BALANCE_SQL,
        "count_corpus": CORPUS_COUNTS_SQL,
        "count_per_delivery": COUNTS_PER_DELIVERY_SQL,
        "corpus_class_stats": CORPUS_CLASS_STATS_SQL,
        "repeated_deliveries": REPEATED_DELIVERIES_SQL,
        "build_model": CORPUS_MODEL_SQL,
        "order_model": ORDERED_MODEL_SQL,
        "model_score_classes": SCORE_CLASSES_SQL,
        "pair_fanout": PAIR_FANOUT_SQL,
        "top_next_words": TOP_NEXT_WORDS_SQL,
        "predict_next_words": PREDICTED_PAIRS_SQL,
        "answer_requests": ANSWERS_SQL,
        "unanswered_requests": UNANSWERED_SQL,
        "busiest_contexts": BUSIEST_CONTEXTS_SQL,
        "model_invariants": MODEL_INVARIANTS_SQL,
        "stage_volume_report": STAGE_VOLUMES_SQL,
        "write_counts_text": COUNTS_TEXT_SQL,
        "write_stats_text": STATS_TEXT_SQL,
        "write_pooled_text": POOLED_TEXT_SQL,
        "write_joined_text": JOINED_TEXT_SQL,
        "write_total_file": TOTAL_TEXT_SQL,
        "parse_count_lines": STORED_ROWS_SQL,
        "merge_partial_counts": STORED_MERGED_SQL,
        "unpivot_folds": STORED_UNPIVOT_SQL,
        "frequency_class_stats": STORED_CLASS_STATS_SQL,
        "join_class_stats": STORED_JOINED_SQL,
        "pool_fold_stats": STORED_POOLED_SQL,
        "attach_corpus_total": STORED_POOLED_WITH_TOTAL_SQL,
        "score_trigrams": STORED_MODEL_SQL,
        "resume_from_counts": STORED_MODEL_SQL,
        "incremental_model_update": COMBINED_MODEL_SQL,
        "extract_ngram_records": DOCUMENT_RECORDS_SQL,
        "model_from_documents": DOCUMENTS_MODEL_SQL,
        "top_next_words_documents": DOCUMENTS_TOP_SQL,
        "documents_build_profile": DOCUMENTS_PROFILE_SQL,
        "correct_redelivered_counts": CORRECTED_COUNTS_SQL,
        "class_table_growth": CLASS_GROWTH_SQL,
        "next_word_accuracy": ACCURACY_SQL,
        "split_sensitivity": SPLIT_SENSITIVITY_SQL,
        "compare_model_releases": RELEASES_SQL,
        "answer_requests_backoff": BACKOFF_SQL,
        "typing_suggestions": TYPING_SQL,
        "complete_phrases": PHRASES_SQL,
        "next_words_over_time": OVER_TIME_SQL,
    }
