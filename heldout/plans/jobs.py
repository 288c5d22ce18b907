"""Runnable jobs over a folder of tables, one per question a data team asks of the corpus.

Each job takes the Spark session and the folder holding the input tables
(``gram_lines``, ``count_lines``, ``context_pairs``, ``documents`` as Parquet),
writes what it must under a fresh run folder (see ``heldout.workspace``) and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.alphabets import HEBREW
from heldout.operators import cleaning, counting, documents, estimation, evaluation, ranking, reports, suggestions
from heldout.plans import build as plan
from heldout.sources import stage_text
from heldout.sources.corpus import ingest_corpus_table as typed_corpus
from heldout.workspace import materialize, run_folder, settings

GRAM = ["w1", "w2", "w3"]
MODEL = ["w1", "w2", "w3", "prob"]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder, read as Parquet."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed corpus lines (seq_key, line, shard, landed_at)."""
    return table(spark, tables_dir, "gram_lines")


def corpus_counts(spark: SparkSession, tables_dir: str, job: str, on_malformed: str = "drop") -> plan.CorpusBuild:
    """Counts, class table and N of the corpus, for jobs that only need the model."""
    return plan.count_corpus_lines(corpus(spark, tables_dir), run_folder(spark, job), on_malformed=on_malformed)


def stored_counts(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Stored counts lines parsed, malformed ones quarantined under ``folder``, merged per trigram."""
    return plan.read_stored_counts(table(spark, tables_dir, "count_lines"), folder)


def stored_build(spark: SparkSession, tables_dir: str, job: str) -> plan.CorpusBuild:
    """Merged stored counts written once, with their class table and N."""
    folder = run_folder(spark, job)
    return plan.counts_and_stats(stored_counts(spark, tables_dir, folder), folder, stored=True)


# ---------------------------------------------------------------- cleaning


def load_ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines as typed records (ngram, unit, occurrences); unreadable counts are null."""
    return cleaning.load_ngram_records(corpus(spark, tables_dir)).select("ngram", "unit", "occurrences")


def filter_arity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose gram is exactly three words, split into w1, w2, w3."""
    records = cleaning.load_ngram_records(corpus(spark, tables_dir))
    return cleaning.filter_arity(records).select(*GRAM, "unit", "occurrences")


def filter_alphabet(spark: SparkSession, tables_dir: str, alphabet: str = HEBREW) -> DataFrame:
    """Three-word records whose words use only the alphabet (Hebrew letters by default)."""
    trigrams = cleaning.filter_arity(cleaning.load_ngram_records(corpus(spark, tables_dir)))
    return cleaning.filter_alphabet(trigrams, alphabet).select(*GRAM, "unit", "occurrences")


def quarantine_malformed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw lines with a clean gram but unreadable count to a quarantine folder."""
    path = f"{run_folder(spark, 'quarantine')}/quarantine"
    bad = cleaning.malformed_lines(corpus(spark, tables_dir))
    return materialize(bad.select("seq_key", "line", "shard", "landed_at"), path)


def rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and readable occurrences per cleaning outcome, all five outcomes listed."""
    return cleaning.rejection_report(corpus(spark, tables_dir))


def rejection_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered shard file: lines landed, kept, malformed and otherwise rejected."""
    return cleaning.rejection_by_delivery(corpus(spark, tables_dir))


def ingest_corpus_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert landed lines once into the typed corpus table (Parquet) and return it."""
    path = f"{run_folder(spark, 'ingest')}/corpus"
    return materialize(typed_corpus(corpus(spark, tables_dir)), path)


# ---------------------------------------------------------------- folds and counts


def folded_corpus(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Cleaned records with their fold."""
    return counting.assign_folds(cleaning.clean_records(corpus(spark, tables_dir)), seed)


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records with the fold of the seeded split (seed 42)."""
    return folded_corpus(spark, tables_dir).select(*GRAM, "unit", "occurrences", "fold")


def corpus_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N: all occurrences of the cleaned corpus, as one row."""
    return counting.corpus_total(cleaning.clean_records(corpus(spark, tables_dir)))


def fold_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, occurrences and distinct trigrams of each fold, to check the split."""
    return counting.fold_balance(folded_corpus(spark, tables_dir))


def count_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting job: quarantine, per-trigram fold counts (text layout too) and the total file."""
    build = plan.count_corpus_lines(corpus(spark, tables_dir), run_folder(spark, "count"))
    plan.write_counting_outputs(build)
    return build.counts.select(*GRAM, "r0", "r1")


def count_per_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial fold counts per delivery, each delivery written as its own table."""
    folder = run_folder(spark, "per-delivery")
    rows = plan.count_deliveries(corpus(spark, tables_dir), folder)
    return rows.select("shard", "landed_at", *GRAM, "r0", "r1")


def corpus_class_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-of-frequency table (fold, r, n_r, t_r) of the cleaned corpus."""
    return corpus_counts(spark, tables_dir, "class-stats").stats.select("fold", "r", "n_r", "t_r")


def approx_distinct_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct trigrams and word pairs, to size a build."""
    return reports.approx_distinct_trigrams(folded_corpus(spark, tables_dir))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards delivered more than once and whether their deliveries hold the same records."""
    return reports.repeated_deliveries(corpus(spark, tables_dir), run_folder(spark, "repeated-deliveries"))


# ---------------------------------------------------------------- stored counts


def parse_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the stored counts files; malformed lines go to a quarantine folder."""
    folder = run_folder(spark, "parse-counts")
    rows, bad = stage_text.parse_count_lines(table(spark, tables_dir, "count_lines"))
    plan.handle_malformed(bad, f"{folder}/quarantine", "quarantine")
    return rows.select("path", *GRAM, "r0", "r1")


def merge_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partial counts (runs, files, fragments) merged into one row per trigram."""
    return stored_counts(spark, tables_dir, run_folder(spark, "merge")).select(*GRAM, "r0", "r1")


def unpivot_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged stored counts as two rows per trigram: its count in each fold and in the other."""
    counts = stored_counts(spark, tables_dir, run_folder(spark, "unpivot"))
    return estimation.unpivot_folds(counts)


def frequency_class_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class table of the merged stored counts; also saved in its text layout."""
    build = stored_build(spark, tables_dir, "class-table")
    stage_text.write_stats_text(build.stats, f"{build.folder}/stats_text")
    return build.stats.select("fold", "r", "n_r", "t_r")


def join_class_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored trigram and fold with the n_r and t_r of its class."""
    build = stored_build(spark, tables_dir, "join")
    return build.joined.select(*GRAM, "fold", "n_r", "t_r")


def pool_fold_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored trigram, the class statistics of both folds added; saved as text."""
    build = stored_build(spark, tables_dir, "pool")
    pooled = estimation.pool_fold_stats(build.joined)
    stage_text.write_pooled_text(pooled, f"{build.folder}/pooled_text")
    return pooled.select(*GRAM, "n_sum", "t_sum")


def attach_corpus_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled statistics of the stored counts with N on every row, ready for scoring."""
    build = stored_build(spark, tables_dir, "attach-total")
    return estimation.attach_corpus_total(build.pooled, build.n).select(*GRAM, "n_sum", "t_sum", "n")


def score_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the stored counts from their pooled statistics and N."""
    build = stored_build(spark, tables_dir, "score")
    return estimation.score_trigrams(estimation.attach_corpus_total(build.pooled, build.n))


def resume_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart from stored counts files: merge, classes, pooled table and sorted model, all written."""
    build = plan.resume_from_counts(table(spark, tables_dir, "count_lines"), run_folder(spark, "resume-counts"))
    return build.model.select(*MODEL)


def incremental_model_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts plus newly landed lines, counted together and rescored."""
    build = plan.incremental_model_update(
        table(spark, tables_dir, "count_lines"), corpus(spark, tables_dir), run_folder(spark, "incremental")
    )
    return build.model.select(*MODEL)


# ---------------------------------------------------------------- the corpus model


def build_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus job, with every stage written; returns the scored model."""
    build = plan.build_corpus_model(corpus(spark, tables_dir), run_folder(spark, "build"))
    return build.model.select(*MODEL)


def order_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus model with each row's place in the published order."""
    build = corpus_counts(spark, tables_dir, "order")
    return ranking.order_model(build.model, f"{build.folder}/order")


def model_score_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per count pattern (r0, r1): how many trigrams share it and their common score."""
    build = corpus_counts(spark, tables_dir, "score-classes")
    return estimation.class_scores(build.counts, build.stats, build.n).select(
        "r0", "r1", "n_trigrams", "n_sum", "t_sum", "prob"
    )


def pair_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word pair: number of continuations, their summed and largest score."""
    return ranking.pair_fanout(corpus_counts(spark, tables_dir, "fanout").model)


def top_next_words(spark: SparkSession, tables_dir: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """The k likeliest continuations of every word pair (k = 5 by default)."""
    return ranking.top_next_words(corpus_counts(spark, tables_dir, "top").model, k)


def busiest_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten word pairs with the most continuations and their five likeliest next words."""
    build = corpus_counts(spark, tables_dir, "busiest")
    return ranking.busiest_contexts(build.model, f"{build.folder}/busiest")


def model_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of totals that must agree in a finished build, for a release check.

    N comes from the cleaned lines, not from the build, so that lost counts show.
    """
    build = corpus_counts(spark, tables_dir, "invariants")
    return reports.model_invariants(build.counts, build.stats, build.model, corpus_total(spark, tables_dir).first()["n"])


def stage_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and UTF-8 bytes of each stage in its text layout, to size and compare runs."""
    build = corpus_counts(spark, tables_dir, "volumes")
    return reports.stage_volume_report(build.counts, build.stats, build.n, build.class_rows)


# ---------------------------------------------------------------- lookups


def predict_next_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five likeliest continuations of each distinct requested word pair."""
    build = corpus_counts(spark, tables_dir, "predict")
    requests = table(spark, tables_dir, "context_pairs")
    return ranking.predict_next_words(build.model, requests, work=f"{build.folder}/predict")


def answer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup request answered with its own number of continuations."""
    build = corpus_counts(spark, tables_dir, "answer")
    requests = table(spark, tables_dir, "context_pairs")
    return ranking.answer_requests(build.model, requests, f"{build.folder}/answer")


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that get no continuation, with the reason."""
    build = corpus_counts(spark, tables_dir, "unanswered")
    requests = table(spark, tables_dir, "context_pairs")
    return ranking.unanswered_requests(build.model, requests, f"{build.folder}/unanswered")


def answer_requests_backoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup request answered from two words of context, else from the last one, else from none."""
    build = corpus_counts(spark, tables_dir, "backoff")
    shorter = [
        plan.counts_and_stats(suggestions.counts_by_context(build.counts, words), f"{build.folder}/model{words}") for words in (1, 0)
    ]
    requests = table(spark, tables_dir, "context_pairs")
    return suggestions.answer_with_backoff([b.model for b in (build, *shorter)], requests, f"{build.folder}/answer")


def typing_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters to type before each next word is among the five suggested."""
    build = corpus_counts(spark, tables_dir, "typing")
    return suggestions.typing_suggestions(build.model, f"{build.folder}/typing")


def complete_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested word pair completed into a phrase, one likeliest next word after the other."""
    build = corpus_counts(spark, tables_dir, "phrases")
    return suggestions.complete_phrases(build.model, table(spark, tables_dir, "context_pairs"), f"{build.folder}/phrases")


def next_words_over_time(spark: SparkSession, tables_dir: str, years: int = 100) -> DataFrame:
    """The likeliest next word of each word pair in every century, with the one before."""
    return suggestions.next_words_over_time(folded_corpus(spark, tables_dir), run_folder(spark, "over-time"), years)


# ---------------------------------------------------------------- stage text files


def _written_lines(spark: SparkSession, path: str) -> DataFrame:
    return stage_text.read_lines(spark, path).select("line")


def write_counts_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the corpus counts in their text layout; return the written lines."""
    build = corpus_counts(spark, tables_dir, "counts-text")
    path = f"{build.folder}/counts_text"
    stage_text.write_counts_text(build.counts, path)
    return _written_lines(spark, path)


def write_stats_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the class table in its text layout; return the written lines."""
    build = corpus_counts(spark, tables_dir, "stats-text")
    path = f"{build.folder}/stats_text"
    stage_text.write_stats_text(build.stats, path)
    return _written_lines(spark, path)


def write_pooled_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the pooled statistics in their text layout; return the written lines."""
    build = corpus_counts(spark, tables_dir, "pooled-text")
    path = f"{build.folder}/pooled_text"
    stage_text.write_pooled_text(build.pooled, path)
    return _written_lines(spark, path)


def write_joined_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the joined table (two lines per trigram) in its text layout; return the written lines."""
    build = corpus_counts(spark, tables_dir, "joined-text")
    path = f"{build.folder}/joined_text"
    stage_text.write_joined_text(build.joined, path)
    return _written_lines(spark, path)


def write_total_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save N as a one-line side file; return its line."""
    build = corpus_counts(spark, tables_dir, "total-file")
    path = f"{build.folder}/total"
    stage_text.write_total_file(spark, build.n, path)
    return _written_lines(spark, path)


def write_model_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the sorted model as one text file; return its lines numbered, scores read back."""
    build = corpus_counts(spark, tables_dir, "model-text")
    path = f"{build.folder}/model.txt"
    stage_text.write_model_text(build.model, path)
    numbered = stage_text.read_lines_numbered(spark, path, f"{build.folder}/numbering")
    value = F.substring_index(F.col("line"), "\t", -1)
    return numbered.select("position", "line", value.try_cast("double").alias("prob"))


# ---------------------------------------------------------------- documents


def extract_ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram records of raw documents: each distinct trigram per document, counted."""
    return documents.extract_ngram_records(table(spark, tables_dir, "documents"))


def documents_build(spark: SparkSession, tables_dir: str, job: str) -> plan.CorpusBuild:
    """Counts, class table and N of a model built from raw documents."""
    return plan.build_documents_model(table(spark, tables_dir, "documents"), run_folder(spark, job))


def model_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trigram model of raw documents (any Unicode letters)."""
    return documents_build(spark, tables_dir, "documents-model").model.select(*MODEL)


def top_next_words_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five likeliest next words after every word pair of the documents model."""
    model = documents_build(spark, tables_dir, "documents-top").model
    return ranking.top_next_words(model, ranking.DEFAULT_K)


PROFILE_SCHEMA = (
    "n_records bigint, n_kept bigint, sum_r0 bigint, sum_r1 bigint, n bigint, n_trigrams bigint, "
    "n_classes bigint, n_pairs bigint, n_scores bigint, prob_sum double"
)


def documents_build_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row size profile of a model build from documents: records, counts, classes, pairs, scores."""
    docs = table(spark, tables_dir, "documents")
    build = documents_build(spark, tables_dir, "documents-profile")
    records = documents.extract_ngram_records(docs)
    kept = F.col("ngram").rlike("\\A\\p{L}+ \\p{L}+ \\p{L}+\\z")
    rec = records.agg(F.count(F.lit(1)).alias("n_records"), F.count_if(kept).alias("n_kept")).first()
    counts = build.counts.agg(
        F.coalesce(F.sum("r0"), F.lit(0)).cast("bigint").alias("sum_r0"),
        F.coalesce(F.sum("r1"), F.lit(0)).cast("bigint").alias("sum_r1"),
        F.count(F.lit(1)).alias("n_trigrams"),
    ).first()
    classes = build.stats.where(F.col("n_r") > 0).count()
    model = build.model
    # Each pair as one string of letters and a space, which takes less room than two words.
    with settings(spark, documents.counting_settings(docs)):
        pairs = model.select(F.concat_ws(" ", "w1", "w2").alias("pair")).distinct().count()
    scores = model.where(F.col("prob").isNotNull()).groupBy("prob").agg(F.count(F.lit(1)).alias("_n")).count()
    prob_sum = model.agg(F.sum("prob")).first()[0]
    values = {
        **rec.asDict(),
        **counts.asDict(),
        "n": counts["sum_r0"] + counts["sum_r1"],
        "n_classes": classes,
        "n_pairs": pairs,
        "n_scores": scores,
        "prob_sum": prob_sum,
    }
    return reports.one_row(spark, values, PROFILE_SCHEMA)


# ---------------------------------------------------------------- deliveries and releases


def correct_redelivered_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and scores of the corpus in which records delivered again count once."""
    build = plan.correct_redelivered_counts(corpus(spark, tables_dir), run_folder(spark, "corrected"))
    return build.scored_counts


def class_table_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency classes per fold, trigrams and occurrences after each landing time."""
    return evaluation.class_table_growth(corpus(spark, tables_dir), run_folder(spark, "class-growth"))


def next_word_accuracy(spark: SparkSession, tables_dir: str, test_year: str = "2008") -> DataFrame:
    """How a model of all other years predicts the records of the test year."""
    return evaluation.next_word_accuracy(corpus(spark, tables_dir), run_folder(spark, "accuracy"), test_year)


def split_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of each trigram's score, and how often it is among the five best, under ten splits."""
    found = evaluation.split_sensitivity(corpus(spark, tables_dir), run_folder(spark, "sensitivity"))
    return found.withColumnRenamed("n_top", "n_top5")


def compare_model_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs of the stored counts' model and the corpus model, with their likeliest next words."""
    old, new = stored_build(spark, tables_dir, "old-release"), corpus_counts(spark, tables_dir, "new-release")
    return evaluation.compare_models(old.model, new.model)
