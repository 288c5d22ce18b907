"""End-to-end corpus jobs: raw lines or stored counts to a scored, sorted model.

Physical shape of a build from raw lines:

1. One scan cleans the lines, assigns folds and partially aggregates per trigram;
   one shuffle keyed by the trigram finishes the counts, which are written once
   (Parquet) because both sides of the scoring join read them.
2. The class statistics are an aggregation of the written counts to a table of a
   few hundred rows; N is the sum of its ``t_r``, so the corpus is never re-read.
3. Scoring joins the counts to the broadcast class table map-side; only the export
   of the sorted model shuffles again (a parallel range sort).

Malformed lines (a clean gram with an unreadable count) are quarantined by a
separate filter-only pass over the lines, or make the build fail, or are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.alphabets import HEBREW, UNICODE_LETTERS
from heldout.operators.cleaning import clean_records, latest_records
from heldout.operators.counting import (
    assign_folds,
    count_by_fold,
    count_with_malformed,
    keyed_records,
    keyed_with_malformed,
    merge_partial_counts,
    sum_keyed,
)
from heldout.operators.documents import count_document_positions, counting_settings, folded_document_positions
from heldout.operators.estimation import (
    class_stats,
    join_class_stats,
    pool_counts,
    class_summary,
    score_counts,
    score_expr,
    unpivot_folds,
)
from heldout.sources.corpus import read_sequence_records, type_corpus_records
from heldout.sources.stage_text import (
    keyed_count_lines,
    write_counts_text,
    write_joined_text,
    write_model_text,
    write_pooled_text,
    write_stats_text,
    write_total_file,
)
from heldout.workspace import materialize, settings

MALFORMED_POLICIES = ("quarantine", "fail", "drop")


class MalformedCountsError(ValueError):
    """Raised when a clean gram carries an unreadable count and the policy is ``'fail'``."""


@dataclass
class CorpusBuild:
    """What a build leaves behind: its folder, the written counts and class tables, and N."""

    folder: str
    counts: DataFrame
    stats: DataFrame
    n: int
    class_rows: int | None = None
    written: dict = field(default_factory=dict)

    @property
    def pooled(self) -> DataFrame:
        return pool_counts(self.counts, self.stats, class_rows=self.class_rows)

    @property
    def scored_counts(self) -> DataFrame:
        """The model with the counts behind each score: w1, w2, w3, r0, r1, prob."""
        pooled = pool_counts(self.counts, self.stats, ["r0", "r1"], self.class_rows)
        prob = score_expr(F.lit(self.n), F.col("n_sum"), F.col("t_sum"))
        return pooled.select("w1", "w2", "w3", "r0", "r1", prob.alias("prob"))

    @property
    def joined(self) -> DataFrame:
        return join_class_stats(unpivot_folds(self.counts), self.stats)

    @property
    def model(self) -> DataFrame:
        return score_counts(self.counts, self.stats, self.n, self.class_rows)


def handle_malformed(bad: DataFrame, path: str, policy: str) -> str | None:
    """Apply the malformed-record policy; returns the quarantine path when one is written."""
    if policy not in MALFORMED_POLICIES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}")
    if policy == "quarantine":
        bad.write.mode("errorifexists").parquet(path)
        return path
    if policy == "fail" and not bad.isEmpty():
        sample = [r[0] for r in bad.limit(5).collect()]
        raise MalformedCountsError(f"clean grams with unreadable counts, e.g. {sample!r}")
    return None


def counts_and_stats(
    counts: DataFrame, folder: str, written: dict | None = None, stored: bool = False
) -> CorpusBuild:
    """Write a counts table once (unless ``stored`` already), derive and write its class
    table, and read N from it."""
    if not stored:
        counts = materialize(counts, f"{folder}/counts")
    stats = materialize(class_stats(counts), f"{folder}/stats")
    n, class_rows = class_summary(stats)
    return CorpusBuild(folder, counts, stats, n, class_rows, dict(written or {}))


def count_corpus_lines(
    lines: DataFrame,
    folder: str,
    alphabet: str = HEBREW,
    seed: int = 42,
    on_malformed: str = "quarantine",
) -> CorpusBuild:
    """Clean, split into folds and count raw corpus lines; quarantine malformed ones.

    With ``'quarantine'`` or ``'fail'`` the counts and the malformed rows come from
    one scan (``count_with_malformed``), written once as ``counted``; the counts are
    its readable groups, the quarantine its malformed rows. With ``'drop'`` malformed
    rows are simply filtered out.
    """
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}")
    if on_malformed == "drop":
        folded = assign_folds(clean_records(lines, alphabet), seed)
        return counts_and_stats(count_by_fold(folded), folder)
    return _split_counted(count_with_malformed(lines, alphabet, seed), folder, on_malformed)


def _split_counted(counted: DataFrame, folder: str, on_malformed: str) -> CorpusBuild:
    """Write counts and malformed rows, which come from one aggregation, and tell them apart."""
    counted = materialize(counted, f"{folder}/counted")
    bad = counted.where(F.col("_raw").isNotNull()).select("_raw.*")
    written = {}
    q = handle_malformed(bad, f"{folder}/quarantine", on_malformed)
    if q:
        written["quarantine"] = q
    counts = counted.where(F.col("_raw").isNull()).select("w1", "w2", "w3", "r0", "r1")
    return counts_and_stats(counts, folder, written, stored=True)


def build_from_corpus_table(
    table: DataFrame, folder: str, alphabet: str = HEBREW, seed: int = 42, on_malformed: str = "quarantine"
) -> CorpusBuild:
    """The whole corpus job from a typed corpus table (see ``type_corpus_records``) instead of raw lines."""
    records = table.withColumn("occurrences", F.col("match_count"))
    raw = [F.col("seq_key"), F.col("malformed").alias("line"), F.col("shard")]
    build = _split_counted(sum_keyed(keyed_records(records, raw, alphabet, seed)), folder, on_malformed)
    write_counting_outputs(build)
    return export_scoring_stages(build)


def model_from_sequence_files(
    spark: SparkSession, path: str, folder: str, alphabet: str = HEBREW, seed: int = 42, on_malformed: str = "quarantine"
) -> CorpusBuild:
    """Convert sequence files once into a typed corpus table (``corpus`` in ``folder``) and build the model from it."""
    table = materialize(type_corpus_records(read_sequence_records(spark, path)), f"{folder}/corpus")
    build = build_from_corpus_table(table, folder, alphabet, seed, on_malformed)
    build.written["corpus"] = f"{folder}/corpus"
    return build


def correct_redelivered_counts(
    lines: DataFrame, folder: str, alphabet: str = HEBREW, seed: int = 42, on_malformed: str = "quarantine"
) -> CorpusBuild:
    """Counts and scores in which every record counts once, however often its shard file was delivered.

    A record counts with its latest line, or not at all if that line is rejected. Delivering any file again
    unchanged alters nothing. Writes the corrected counts and the quarantine as ``count_corpus_lines`` does.
    """
    return count_corpus_lines(latest_records(lines), folder, alphabet, seed, on_malformed)


def write_counting_outputs(build: CorpusBuild) -> CorpusBuild:
    """The counting job's side outputs: counts in text layout and the total file."""
    spark = build.counts.sparkSession
    write_counts_text(build.counts, f"{build.folder}/counts_text")
    write_total_file(spark, build.n, f"{build.folder}/total")
    build.written.update(counts_text=f"{build.folder}/counts_text", total=f"{build.folder}/total")
    return build


def export_scoring_stages(build: CorpusBuild, joined: bool = False) -> CorpusBuild:
    """Write the class table, the pooled table (and optionally the joined table) as text,
    and the model as one sorted text file."""
    f = build.folder
    write_stats_text(build.stats, f"{f}/stats_text")
    write_pooled_text(build.pooled, f"{f}/pooled_text")
    build.written.update(stats_text=f"{f}/stats_text", pooled_text=f"{f}/pooled_text")
    if joined:
        write_joined_text(build.joined, f"{f}/joined_text")
        build.written["joined_text"] = f"{f}/joined_text"
    write_model_text(build.model, f"{f}/model.txt")
    build.written["model_text"] = f"{f}/model.txt"
    return build


def build_corpus_model(
    lines: DataFrame,
    folder: str,
    alphabet: str = HEBREW,
    seed: int = 42,
    on_malformed: str = "quarantine",
) -> CorpusBuild:
    """The whole corpus job: lines to counts, classes, pooled statistics and sorted model.

    Writes under ``folder``: ``quarantine`` (malformed lines), ``counts`` (Parquet),
    ``counts_text``, ``stats``, ``stats_text``, ``pooled_text``, ``total`` (N) and
    ``model.txt`` (one file, sorted for next-word lookup).
    """
    build = count_corpus_lines(lines, folder, alphabet, seed, on_malformed)
    write_counting_outputs(build)
    return export_scoring_stages(build)


def read_stored_counts(count_lines: DataFrame, folder: str, on_malformed: str = "quarantine") -> DataFrame:
    """Stored counts lines parsed, malformed ones quarantined, fragments merged per trigram.

    One scan and one aggregation give both: the merged counts and the malformed
    lines (see ``keyed_count_lines``), written once as ``counted`` under ``folder``.
    The returned counts are read from that written table.
    """
    counted = materialize(sum_keyed(keyed_count_lines(count_lines)), f"{folder}/counted")
    handle_malformed(counted.where(F.col("_raw").isNotNull()).select("_raw.*"), f"{folder}/quarantine", on_malformed)
    return counted.where(F.col("_raw").isNull()).select("w1", "w2", "w3", "r0", "r1")


def resume_from_counts(count_lines: DataFrame, folder: str, on_malformed: str = "quarantine") -> CorpusBuild:
    """Restart from stored counts files: merge them, then class table, pooled table and model.

    Every output goes to a new folder and every input is read-only, so re-running
    after a stop at any point gives the same rows.
    """
    build = counts_and_stats(read_stored_counts(count_lines, folder, on_malformed), folder, stored=True)
    build.written["quarantine"] = f"{folder}/quarantine"
    return export_scoring_stages(build)


def incremental_model_update(
    count_lines: DataFrame,
    new_lines: DataFrame,
    folder: str,
    alphabet: str = HEBREW,
    seed: int = 42,
) -> CorpusBuild:
    """Add newly delivered corpus lines to stored counts and rescore everything.

    New lines are cleaned and folded like a fresh corpus; stored counts lines and new
    records are summed per trigram in one aggregation, so the result equals one
    build over both inputs however the new lines were batched. N and every class
    change with any new record, so the model is rescored over the combined counts.
    """
    stored_keyed = keyed_count_lines(count_lines)
    new_keyed = keyed_with_malformed(new_lines, alphabet, seed)
    # Stored lines and new rows meet in one aggregation: one scan of each input and one
    # shuffle, summed map-side first; malformed lines of either come out as groups of their
    # own, told apart by the shape of their raw row.
    no_stored = F.lit(None).cast(stored_keyed.schema["_raw"].dataType)
    no_new = F.lit(None).cast(new_keyed.schema["_raw"].dataType)
    rest = ["_row", "w1", "w2", "w3", "r0", "r1"]
    both = stored_keyed.select(F.col("_raw").alias("_stored_raw"), no_new.alias("_new_raw"), *rest).unionByName(
        new_keyed.select(no_stored.alias("_stored_raw"), F.col("_raw").alias("_new_raw"), *rest)
    )
    counted = materialize(
        both.groupBy("_stored_raw", "_new_raw", "_row", "w1", "w2", "w3").agg(
            F.sum("r0").cast("bigint").alias("r0"), F.sum("r1").cast("bigint").alias("r1")
        ),
        f"{folder}/counted",
    )
    handle_malformed(
        counted.where(F.col("_stored_raw").isNotNull()).select("_stored_raw.*"),
        f"{folder}/stored/quarantine",
        "quarantine",
    )
    handle_malformed(
        counted.where(F.col("_new_raw").isNotNull()).select("_new_raw.*"), f"{folder}/new/quarantine", "quarantine"
    )
    clean = F.col("_stored_raw").isNull() & F.col("_new_raw").isNull()
    counts = counted.where(clean).select("w1", "w2", "w3", "r0", "r1")
    combined = counts_and_stats(counts, folder, stored=True)
    write_counts_text(combined.counts, f"{folder}/counts_text")
    combined.written.update(
        counts_text=f"{folder}/counts_text",
        quarantine_stored=f"{folder}/stored/quarantine",
        quarantine_new=f"{folder}/new/quarantine",
    )
    return combined


def build_documents_model(
    docs: DataFrame,
    folder: str,
    alphabet: str = UNICODE_LETTERS,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> CorpusBuild:
    """Counts, classes and N of a trigram model built from raw documents.

    Trigram positions are counted straight into fold sums: the fold of a position is
    the fold of its (document, trigram) record, so no per-document grouping and its
    shuffle are needed before the one shuffle keyed by the trigram.
    """
    folded = folded_document_positions(docs, alphabet, seed, id_col, text_col)
    with settings(docs.sparkSession, counting_settings(docs)):
        counts = materialize(count_document_positions(folded), f"{folder}/counts")
    return counts_and_stats(counts, folder, stored=True)


def count_deliveries(lines: DataFrame, folder: str, alphabet: str = HEBREW, seed: int = 42) -> DataFrame:
    """Partial counts per delivery ``(shard, landed_at)``, written as one table per delivery.

    The table is partitioned on disk by delivery, so each delivery's counts are a
    folder of their own that a later merge (``merge_partial_counts``) can read in
    any grouping. Before writing, rows are range-partitioned by delivery and then
    trigram: each task holds a contiguous slice of one or a few deliveries, so a
    delivery gets about as many files as its size needs, and a delivery that is a
    large share of the corpus is still split over many tasks.
    """
    folded = assign_folds(clean_records(lines, alphabet), seed)
    per_delivery = count_by_fold(folded, keys=["shard", "landed_at"])
    path = f"{folder}/per_delivery"
    keyed = per_delivery.withColumn("delivery", F.concat_ws("@", "shard", F.col("landed_at").cast("string")))
    keyed.repartitionByRange("delivery", "w1", "w2", "w3").write.partitionBy("delivery").mode("errorifexists").parquet(
        path
    )
    return lines.sparkSession.read.parquet(path).drop("delivery")
