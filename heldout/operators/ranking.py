"""Ordering the model and looking up the likeliest next words of word pairs.

Word pairs are heavily skewed: one pair can own a large share of all trigrams. The
top-k operators therefore rank with ``row_number() <= k``, which Spark turns into a
partial ``WindowGroupLimit`` before the shuffle: every map task keeps at most k rows
per pair, so the hot pair reaches its reducer as k rows per map task, never as its
whole continuation list. Lookups join requests to those top-k rows (bounded per
pair), never to the raw model. For a k beyond Spark's pre-shuffle limit, ranks are
derived from a distributed global sort (``rank_by_position``) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators.estimation import checked_broadcast, estimated_bytes
from heldout.workspace import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, materialize, run_folder

GRAM = ["w1", "w2", "w3"]
PAIR = ["w1", "w2"]
DEFAULT_K = 5


def continuation_order():
    """Best continuation first: prob descending (null last), then w3 in binary order."""
    return [F.col("prob").desc_nulls_last(), F.col("w3").asc()]


def model_order():
    """Published order: word pair ascending, then best continuation first."""
    return [F.col("w1").asc(), F.col("w2").asc(), *continuation_order()]


def rank_within_pair():
    """Row number of a continuation within its word pair, best first."""
    return F.row_number().over(Window.partitionBy(*PAIR).orderBy(*continuation_order())).cast("bigint")


def window_limit_threshold(spark) -> int:
    """Largest k for which Spark limits each pair's rows before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))


def top_next_words(model: DataFrame, k: int = DEFAULT_K, work: str | None = None) -> DataFrame:
    """The k best continuations of every word pair, with ``rank`` 1..k (no shared ranks).

    Up to Spark's window-group-limit threshold the ranking window keeps at most k
    rows per pair in every map task before the shuffle. For a larger k ranks come
    from the distributed global sort instead (its tables go under ``work``, or a
    fresh run folder), so no pair's full continuation list is ranked inside one task.
    """
    if int(k) > window_limit_threshold(model.sparkSession):
        ranked = rank_by_position(model, work or run_folder(model.sparkSession, "top-next-words"))
    else:
        ranked = model.select(*GRAM, "prob").withColumn("rank", rank_within_pair())
    return ranked.where(F.col("rank") <= F.lit(int(k)))


def requested_pairs(contexts: DataFrame) -> DataFrame:
    """Distinct word pairs asked about, both words present, compared exactly."""
    return contexts.where(F.col("w1").isNotNull() & F.col("w2").isNotNull()).select(*PAIR).distinct()


def top_words_of_pairs(model: DataFrame, pairs: DataFrame, k: int, work: str) -> DataFrame:
    """The k best continuations of the given word pairs, with ``rank``; tables go under ``work``.

    The pair list is written once and counted. Up to the broadcast limit the model is
    filtered by it in the map tasks and then ranked. Beyond it every pair is ranked
    first, at most k rows of each leaving a map task, and written; the join then
    meets at most k rows per pair, so a hot pair is never gathered in one task.
    """
    stored = materialize(pairs, f"{work}/pairs")
    if stored.count() <= BROADCAST_ROW_LIMIT and estimated_bytes(stored) <= BROADCAST_BYTE_LIMIT:
        return top_next_words(model.join(F.broadcast(stored), PAIR, "left_semi"), k, f"{work}/ranking")
    ranked = materialize(top_next_words(model, k, f"{work}/ranking"), f"{work}/all_ranked")
    return ranked.join(stored, PAIR, "left_semi")


def predict_next_words(model: DataFrame, contexts: DataFrame, k: int = DEFAULT_K, work: str | None = None) -> DataFrame:
    """Top k continuations of each distinct requested word pair; unknown pairs give no rows."""
    work = work or run_folder(model.sparkSession, "predict-next-words")
    return top_words_of_pairs(model, requested_pairs(contexts), k, work).select(*GRAM, "prob", "rank")


def request_limit(default_k: int = DEFAULT_K):
    """Each request's own k (null means ``default_k``)."""
    return F.coalesce(F.col("k"), F.lit(int(default_k)))


def answer_requests(model: DataFrame, requests: DataFrame, work: str, default_k: int = DEFAULT_K) -> DataFrame:
    """Ranks 1..k of the requested pair for every request, each with its own k.

    The largest k asked for bounds how many ranked rows per pair are kept. The
    answers are first computed once per distinct (pair, k) and written; requests
    then pick them up through a broadcast join (size checked), so a pair asked
    about very often is never gathered into one task.
    """
    spark = requests.sparkSession
    asked = requests.where(F.col("w1").isNotNull() & F.col("w2").isNotNull()).withColumn(
        "_k", request_limit(default_k)
    ).where(F.col("_k") > 0)
    asked = materialize(asked.select("request_id", *PAIR, "_k"), f"{work}/requests")
    max_k = asked.agg(F.max("_k")).first()[0]
    if max_k is None:
        return spark.createDataFrame([], "request_id bigint, rank bigint, w3 string, prob double")
    pairs = asked.select(*PAIR).distinct()
    ranked = top_words_of_pairs(model, pairs, int(max_k), work)
    ranked = materialize(ranked, f"{work}/ranked")
    wanted = asked.select(*PAIR, "_k").distinct()
    answers = ranked.join(checked_broadcast(materialize(wanted, f"{work}/wanted")), PAIR).where(F.col("rank") <= F.col("_k"))
    answers = materialize(answers, f"{work}/answers")
    return asked.join(checked_broadcast(answers), PAIR + ["_k"]).select("request_id", "rank", "w3", "prob")


def unanswered_requests(model: DataFrame, requests: DataFrame, work: str, default_k: int = DEFAULT_K) -> DataFrame:
    """Requests that get no continuation, with the first reason that applies."""
    null_word = F.col("w1").isNull() | F.col("w2").isNull()
    bad_k = F.col("k").isNotNull() & (F.col("k") <= 0)
    pairs = materialize(requested_pairs(requests), f"{work}/pairs")
    known = materialize(
        model.join(checked_broadcast(pairs), PAIR, "left_semi").select(*PAIR).distinct().withColumn("_known", F.lit(True)),
        f"{work}/known",
    )
    tagged = requests.join(checked_broadcast(known), PAIR, "left")
    reason = (
        F.when(null_word, F.lit("null_word"))
        .when(bad_k, F.lit("bad_k"))
        .when(F.col("_known").isNull(), F.lit("unknown_pair"))
    )
    return tagged.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def _numbered(model: DataFrame, work: str) -> DataFrame:
    """Model rows in published order with ``_part`` (sorted partition) and ``position``.

    A range-partitioned parallel sort orders the rows; each sorted partition numbers
    its rows with ``monotonically_increasing_id`` (partition index in the high bits,
    row index in the low bits), and the result is written once so the numbering is
    fixed. The rows per partition form a table as small as the number of partitions;
    its running sum gives each partition's offset.
    """
    numbered = model.select(*GRAM, "prob").orderBy(*model_order()).withColumn("_id", F.monotonically_increasing_id())
    numbered = materialize(numbered, f"{work}/sorted")
    part = F.shiftright(F.col("_id"), 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = materialize(
        sizes.withColumn(
            "_offset",
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")),
        f"{work}/offsets",
    )
    local = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return (
        numbered.withColumn("_part", part)
        .join(checked_broadcast(offsets), "_part")
        .select("_part", (F.col("_offset") + local + 1).cast("bigint").alias("position"), *GRAM, "prob")
    )


def order_model(model: DataFrame, work: str) -> DataFrame:
    """Every model row with ``position``, its 1-based place in the published order."""
    return _numbered(model, work).select("position", *GRAM, "prob")


def rank_by_position(model: DataFrame, work: str) -> DataFrame:
    """Every model row with its ``rank`` within its word pair, exact for groups of any size.

    Ranks come from the global order: rank = position - (first position of the pair)
    + 1. A pair's first position is found per sorted partition (groups keyed by
    partition and pair, so a hot pair is split across partitions); only pairs that
    run across a partition boundary, at most two per partition, need the minimum
    over partitions, and that table is broadcast.
    """
    rows = _numbered(model, work)
    local = materialize(
        rows.groupBy("_part", *PAIR).agg(F.min("position").alias("_local_start")), f"{work}/local_starts"
    )
    spanning = materialize(
        local.groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("_parts"), F.min("_local_start").alias("_start"))
        .where(F.col("_parts") > 1)
        .select(*PAIR, "_start"),
        f"{work}/spanning_starts",
    )
    start = F.coalesce(F.col("_start"), F.col("_local_start"))
    return (
        rows.join(local, ["_part", *PAIR])
        .join(checked_broadcast(spanning), PAIR, "left")
        .select(*GRAM, "prob", (F.col("position") - start + 1).cast("bigint").alias("rank"))
    )


def pair_fanout(model: DataFrame) -> DataFrame:
    """Per word pair: number of continuations, their summed and largest score."""
    return model.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_next"), F.sum("prob").alias("prob_sum"), F.max("prob").alias("prob_max")
    )


def busiest_contexts(model: DataFrame, work: str, n_pairs: int = 10, k: int = DEFAULT_K) -> DataFrame:
    """The pairs with the most continuations (ties by w1, w2) and their top k words each."""
    fanout = pair_fanout(model)
    chosen = fanout.orderBy(F.col("n_next").desc(), F.col("w1").asc(), F.col("w2").asc()).limit(int(n_pairs))
    chosen = materialize(
        chosen.withColumn(
            "pair_rank",
            F.row_number().over(Window.orderBy(F.col("n_next").desc(), F.col("w1").asc(), F.col("w2").asc())).cast("bigint"),
        ).select(*PAIR, "pair_rank"),
        f"{work}/chosen",
    )
    top = top_next_words(model.join(F.broadcast(chosen), PAIR, "left_semi"), k)
    return top.join(F.broadcast(chosen), PAIR).select("pair_rank", *GRAM, "prob", "rank")
