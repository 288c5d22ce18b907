"""Restarting a corpus build from the stage files an earlier run saved.

A build saves each stage in its text layout; a run that stopped can start again
from the latest stage it finished instead of re-reading the corpus:

- from the counts alone: class statistics, scores and the sorted model
- from counts and class statistics (read as one bag and told apart by key): join
- from the joined table: pool each trigram's two lines
- from the pooled table and the total file: score and export the sorted model

Inputs are only read and outputs go to a new folder, so a restart that is itself
stopped can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.layouts import parse_gram_key, parse_pair_value
from heldout.operators.estimation import (
    attach_corpus_total,
    join_class_stats,
    pool_fold_stats,
    score_trigrams,
    unpivot_folds,
)
from heldout.plans.build import CorpusBuild, counts_and_stats, export_scoring_stages
from heldout.sources.stage_text import (
    parse_stats_lines,
    read_counts_text,
    read_joined_text,
    read_pooled_text,
    read_total_file,
    union_stage_tables,
    write_joined_text,
    write_model_text,
    write_pooled_text,
)
from heldout.workspace import materialize

GRAM = ["w1", "w2", "w3"]


def split_stage_bag(bag: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts rows and statistics rows of a labelled bag of stage lines."""
    counts_part = bag.where(F.col("kind") == "counts")
    w = parse_gram_key(F.col("rec_key"))
    r0, r1 = parse_pair_value(F.col("rec_value"))
    counts = counts_part.select(w[0].alias("w1"), w[1].alias("w2"), w[2].alias("w3"), r0.alias("r0"), r1.alias("r1"))
    stats_part = bag.where(F.col("kind") == "stats").select(
        F.concat(F.col("rec_key"), F.lit("\t"), F.col("rec_value")).alias("line")
    )
    return counts, parse_stats_lines(stats_part)


def resume_from_counts_text(spark: SparkSession, counts_dir: str, folder: str) -> CorpusBuild:
    """Class table, scores and sorted model from the counts text that a build saved itself.

    Every line counts, also one with empty words or negative counts. The counts are one row per trigram already, so
    nothing is merged. Stored counts of other runs, which come in fragments and with damaged lines, go through
    ``build.resume_from_counts`` instead.
    """
    return export_scoring_stages(counts_and_stats(read_counts_text(spark, counts_dir), folder))


def resume_from_stats(spark: SparkSession, counts_dir: str, stats_dir: str, folder: str) -> DataFrame:
    """Join saved counts to saved class statistics: two rows per trigram; writes the joined text."""
    counts, stats = split_stage_bag(union_stage_tables(spark, [counts_dir, stats_dir]))
    stats = materialize(stats, f"{folder}/stats")
    joined = join_class_stats(unpivot_folds(counts), stats).select(*GRAM, "fold", "n_r", "t_r")
    joined = materialize(joined, f"{folder}/joined")
    write_joined_text(joined, f"{folder}/joined_text")
    return joined


def resume_from_joined(spark: SparkSession, joined_dir: str, folder: str) -> DataFrame:
    """Pool saved joined lines per trigram; writes the pooled text."""
    pooled = materialize(pool_fold_stats(read_joined_text(spark, joined_dir)), f"{folder}/pooled")
    write_pooled_text(pooled, f"{folder}/pooled_text")
    return pooled


def resume_from_pooled(spark: SparkSession, pooled_dir: str, total_path: str, folder: str) -> DataFrame:
    """Score saved pooled lines with the saved N; writes the model as one sorted text file."""
    n = read_total_file(spark, total_path).first()["n"]
    model = score_trigrams(attach_corpus_total(read_pooled_text(spark, pooled_dir), int(n)))
    model = materialize(model, f"{folder}/model")
    write_model_text(model, f"{folder}/model.txt")
    return model
