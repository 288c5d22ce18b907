"""Questions asked of a model before it is released: is it accurate, stable, still small, and what changes?

All work on raw corpus lines or finished models. Each reads the lines once and keeps one row per
trigram of them; everything after that works on these counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.functions.alphabets import HEBREW
from heldout.functions.folds import fold_of
from heldout.operators.cleaning import clean_records
from heldout.operators.counting import assign_folds, count_by_fold
from heldout.operators.estimation import (
    attach_corpus_total,
    checked_broadcast,
    class_stats,
    class_summary,
    pool_counts,
    score_expr,
)
from heldout.operators.ranking import DEFAULT_K, continuation_order, rank_within_pair
from heldout.workspace import materialize

GRAM = ["w1", "w2", "w3"]
PAIR = ["w1", "w2"]


def _sum_if(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over the rows that meet the condition, 0 without any."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- accuracy


def next_word_accuracy(
    lines: DataFrame, work: str, test_unit: str = "2008", k: int = DEFAULT_K, alphabet: str = HEBREW, seed: int = 42
) -> DataFrame:
    """How well the records of one unit (by default the year 2008) are predicted by a model of all others.

    Every test record has one outcome: the rank ``'1'`` to ``'k'`` of its third word among the likeliest next words
    of its first two, ``'lower'``, ``'unseen_word'`` (the pair is known, but not with this word) or ``'unknown_pair'``.
    Returns ``outcome``, ``n_records``, ``occurrences`` and ``share`` (of all test occurrences, null if these add up to 0).

    Training and test counts come from one scan and one shuffle. Only the k best words of a pair are ever ranked:
    what is known but not among them is ``'lower'``, so a pair with very many next words is no burden.
    """
    folded = assign_folds(clean_records(lines, alphabet), seed)
    tested, occurrences = F.col("unit").eqNullSafe(F.lit(test_unit)), F.col("occurrences")
    counts = materialize(
        folded.groupBy(*GRAM).agg(
            _sum_if(~tested & (F.col("fold") == 0), occurrences).alias("r0"),
            _sum_if(~tested & (F.col("fold") == 1), occurrences).alias("r1"),
            F.bool_or(~tested).alias("trained"),
            F.count_if(tested).alias("n_records"),
            _sum_if(tested, occurrences).alias("occurrences"),
        ),
        f"{work}/split_counts",
    )
    known = counts.where("trained")
    stats = materialize(class_stats(known), f"{work}/stats")
    n, class_rows = class_summary(stats)
    pooled = attach_corpus_total(pool_counts(known, stats, ["n_records", "occurrences"], class_rows), n)
    model = pooled.withColumn("prob", score_expr(F.col("n"), F.col("n_sum"), F.col("t_sum")))

    figures = ["n_records", "occurrences"]
    best = model.withColumn("rank", rank_within_pair()).where(F.col("rank") <= k).where("n_records > 0")
    best = best.groupBy("rank").agg(*[F.sum(c).alias(c) for c in figures])
    below = best.select(F.lit("lower").alias("outcome"), *[(-F.col(c)).alias(c) for c in figures])
    pairs = counts.groupBy(*PAIR).agg(F.bool_or("trained").alias("known"), *[_sum_if(~F.col("trained"), F.col(c)).alias(c) for c in figures])
    found = (
        best.select(F.col("rank").cast("string").alias("outcome"), *figures)
        .unionByName(below)
        .unionByName(known.select(F.lit("lower").alias("outcome"), *figures))
        .unionByName(pairs.select(F.when(F.col("known"), "unseen_word").otherwise("unknown_pair").alias("outcome"), *figures))
        .groupBy("outcome")
        .agg(*[F.sum(c).alias(c) for c in figures])
    )
    outcomes = [*(str(i + 1) for i in range(k)), "lower", "unseen_word", "unknown_pair"]
    every = lines.sparkSession.createDataFrame([(o,) for o in outcomes], "outcome string")
    filled = F.broadcast(every).join(found, "outcome", "left").select("outcome", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures])
    filled = materialize(filled, f"{work}/outcomes")
    total = filled.agg(F.sum("occurrences")).first()[0]
    return filled.withColumn("share", F.try_divide(F.col("occurrences").cast("double"), F.lit(total).cast("double")))


# ---------------------------------------------------------------- stability


def split_sensitivity(lines: DataFrame, work: str, seeds: Iterable[int] = range(42, 52), k: int = DEFAULT_K, alphabet: str = HEBREW) -> DataFrame:
    """How far each trigram's score and its place among the k best depend on the random two-fold split.

    Returns one row per trigram: smallest, largest and mean score over the models of all ``seeds`` (``prob_min``,
    ``prob_max``, ``prob_mean``) and in how many of them it is among its pair's k best next words (``n_top``).

    The fold counts under all seeds come from one scan and one shuffle. Trigrams with equal fold counts have equal
    scores, so each split is scored once per count pattern, and the small table of these scores is joined back.
    """
    seeds, occurrences = list(seeds), F.col("occurrences")
    words = [F.col(w) for w in GRAM]
    in_first = [_sum_if(fold_of(s, F.col("unit"), *words) == 0, occurrences).alias(f"first_{s}") for s in seeds]
    counts = clean_records(lines, alphabet).groupBy(*GRAM).agg(F.sum("occurrences").cast("bigint").alias("total"), *in_first)
    counts = materialize(counts, f"{work}/split_counts")
    n = counts.agg(F.sum("total")).first()[0] or 0

    each = F.explode(F.array(*[F.struct(F.lit(s).alias("seed"), F.col(f"first_{s}").alias("r0"), (F.col("total") - F.col(f"first_{s}")).alias("r1")) for s in seeds]))
    splits = counts.select(*GRAM, each.alias("split")).select(*GRAM, "split.*")
    patterns = materialize(splits.groupBy("seed", "r0", "r1").agg(F.count("*").alias("trigrams")), f"{work}/patterns")
    by_fold = patterns.select("seed", "trigrams", F.expr("stack(2, 0, r0, r1, 1, r1, r0) AS (fold, r, r_other)"))
    stats = by_fold.groupBy("seed", "fold", "r").agg(
        F.sum("trigrams").cast("bigint").alias("n_r"), F.sum(F.col("trigrams") * F.col("r_other")).cast("bigint").alias("t_r")
    )
    stats = materialize(stats, f"{work}/stats")
    for fold in (0, 1):
        one = stats.where(F.col("fold") == fold).select("seed", F.col("r").alias(f"r{fold}"), F.col("n_r").alias(f"n{fold}"), F.col("t_r").alias(f"t{fold}"))
        patterns = patterns.join(checked_broadcast(one), ["seed", f"r{fold}"])
    prob = score_expr(F.lit(n), F.col("n0") + F.col("n1"), F.col("t0") + F.col("t1"))
    scores = materialize(patterns.select("seed", "r0", "r1", prob.alias("prob")), f"{work}/scores")

    scored = splits.join(checked_broadcast(scores), ["seed", "r0", "r1"]).select("seed", *GRAM, "prob")
    rank = F.row_number().over(Window.partitionBy("seed", *PAIR).orderBy(*continuation_order()))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= k).select(*GRAM, F.lit(None).cast("double").alias("prob"), F.lit(1).alias("top"))
    both = scored.select(*GRAM, "prob", F.lit(0).alias("top")).unionByName(best)
    return both.groupBy(*GRAM).agg(
        F.min("prob").alias("prob_min"), F.max("prob").alias("prob_max"), F.avg("prob").alias("prob_mean"), F.sum("top").cast("bigint").alias("n_top")
    )


# ---------------------------------------------------------------- growth


def class_table_growth(lines: DataFrame, work: str, alphabet: str = HEBREW, seed: int = 42) -> DataFrame:
    """Size of the class table, the counts and the corpus after each landing time.

    Returns two rows (fold 0 and 1) for every ``landed_at`` of the lines: ``n_classes``, the distinct counts that trigrams
    have in the fold, ``n_trigrams`` and ``n``, all over the lines landed by then.

    No corpus is counted twice. When a landing changes a trigram's count in a fold, the trigram leaves one class and
    enters another; these moves, summed over time, give the number of members of every class at any moment.
    """
    landed = count_by_fold(assign_folds(clean_records(lines, alphabet), seed), keys=["landed_at"])
    so_far = Window.partitionBy(*GRAM).orderBy("landed_at")
    running = landed.select(
        "landed_at",
        (F.row_number().over(so_far) == 1).alias("new"),
        *[c for f in (0, 1) for c in (F.col(f"r{f}"), F.sum(f"r{f}").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(f"after{f}"))],
    )
    moves = []
    for f in (0, 1):
        enters = F.struct(F.lit(f).alias("fold"), F.col(f"after{f}").alias("r"), F.lit(1).alias("members"))
        leaves = F.struct(F.lit(f).alias("fold"), (F.col(f"after{f}") - F.col(f"r{f}")).alias("r"), F.lit(-1).alias("members"))
        moves += [enters, F.when(~F.col("new"), leaves)]
    moved = running.select("landed_at", F.explode(F.array_compact(F.array(*moves))).alias("move")).select("landed_at", "move.*")
    moved = moved.groupBy("fold", "r", "landed_at").agg(F.sum("members").alias("members")).where("members <> 0")

    now = F.sum("members").over(Window.partitionBy("fold", "r").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0))
    before = F.col("now") - F.col("members")
    opened = moved.withColumn("now", now).withColumn("classes", (F.col("now") > 0).cast("int") - (before > 0).cast("int"))
    per_time = opened.groupBy("landed_at").agg(
        _sum_if(F.col("fold") == 0, F.col("classes")).alias("classes0"),
        _sum_if(F.col("fold") == 1, F.col("classes")).alias("classes1"),
        _sum_if(F.col("fold") == 0, F.col("members")).alias("n_trigrams"),
        F.sum(F.col("r") * F.col("members")).cast("bigint").alias("n"),
    )
    per_time = materialize(lines.select("landed_at").distinct().join(per_time, "landed_at", "left"), f"{work}/per_time")
    # One row per landing time from here on.
    until = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    figures = ["classes0", "classes1", "n_trigrams", "n"]
    totals = per_time.select("landed_at", *[F.coalesce(F.sum(c).over(until), F.lit(0)).cast("bigint").alias(c) for c in figures])
    return totals.select("landed_at", F.expr("stack(2, 0, classes0, 1, classes1) AS (fold, n_classes)"), "n_trigrams", "n")


# ---------------------------------------------------------------- releases


def compare_models(old: DataFrame, new: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Which word pairs change their likeliest next word between two models (w1, w2, w3, prob).

    Returns for every pair of either model: ``old_next`` and ``new_next``, its likeliest next words (null where the model
    lacks the pair); ``n_common``, the words that both have among their k best; and ``status``: ``'added'``,
    ``'dropped'``, ``'same'`` or ``'changed'``. At most k rows of each pair and model leave a map task.
    """

    def best(model: DataFrame, release: str) -> DataFrame:
        ranked = model.select(*GRAM, "prob").withColumn("rank", rank_within_pair()).where(F.col("rank") <= k)
        return ranked.select(*PAIR, "w3", "rank", F.lit(release).alias("release"))

    from_old, from_new = F.col("release") == "old", F.col("release") == "new"
    pairs = best(old, "old").unionByName(best(new, "new")).groupBy(*PAIR).agg(
        F.max(F.when(from_old & (F.col("rank") == 1), F.col("w3"))).alias("old_next"),
        F.max(F.when(from_new & (F.col("rank") == 1), F.col("w3"))).alias("new_next"),
        F.collect_list(F.when(from_old, F.col("w3"))).alias("old_words"),
        F.collect_list(F.when(from_new, F.col("w3"))).alias("new_words"),
    )
    status = (
        F.when(F.col("old_next").isNull(), "added")
        .when(F.col("new_next").isNull(), "dropped")
        .when(F.col("old_next") == F.col("new_next"), "same")
        .otherwise("changed")
    )
    common = F.size(F.array_intersect("old_words", "new_words")).cast("bigint")
    return pairs.select(*PAIR, "old_next", "new_next", common.alias("n_common"), status.alias("status"))
