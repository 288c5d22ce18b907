"""What a next-word service serves beyond plain lookups: shorter contexts, typed beginnings, whole phrases and models by period.

Everything is derived from one table of trigram counts or one finished model. As in plain lookups, at
most k rows of a group of next words leave a map task, so a very common word pair is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.operators.counting import count_by_fold
from heldout.operators.estimation import checked_broadcast, score_expr
from heldout.operators.ranking import DEFAULT_K, answer_requests, continuation_order, requested_pairs, top_next_words
from heldout.workspace import materialize

GRAM = ["w1", "w2", "w3"]
PAIR = ["w1", "w2"]

# Beginnings of words up to this length are compared as they are, longer ones by their SHA-256.
LONGEST_PLAIN_BEGINNING = 32
# Letters after which the words still left are ranked for all longer beginnings together.
TYPED_ONE_BY_ONE = 4


# ---------------------------------------------------------------- shorter contexts


def shorten_context(table: DataFrame, context_words: int) -> DataFrame:
    """``table`` with only the last ``context_words`` (0 to 2) of w1 and w2; those left out become empty."""
    for word in PAIR[: 2 - context_words]:
        table = table.withColumn(word, F.lit(""))
    return table


def counts_by_context(counts: DataFrame, context_words: int) -> DataFrame:
    """Fold counts of the next words after the last ``context_words`` words, summed over the words before these."""
    sums = [F.sum(r).cast("bigint").alias(r) for r in ("r0", "r1")]
    return shorten_context(counts.select(*GRAM, "r0", "r1"), context_words).groupBy(*GRAM).agg(*sums)


def answer_with_backoff(models: list[DataFrame], requests: DataFrame, work: str, default_k: int = DEFAULT_K) -> DataFrame:
    """Answer each request from the first model that knows its context.

    ``models`` are those of two words, one word and no word of context, with unused words empty. Returns
    ``request_id``, ``rank`` (1 to the request's k), ``context_words``, ``w3`` and ``prob``. Models are never mixed,
    so a request can get fewer than k rows. A null word is unknown to every model that looks at it.
    """
    left, answers = requests, []
    for context_words, model in zip((2, 1, 0), models):
        folder = f"{work}/context{context_words}"
        left = materialize(shorten_context(left, context_words), f"{folder}/open")
        found = answer_requests(model, left, folder, default_k)
        answers.append(found.select("request_id", "rank", F.lit(context_words).alias("context_words"), "w3", "prob"))
        if context_words:
            pairs = materialize(requested_pairs(left), f"{folder}/asked")
            known = materialize(model.join(checked_broadcast(pairs), PAIR, "left_semi").select(*PAIR).distinct(), f"{folder}/known")
            left = left.join(checked_broadcast(known), PAIR, "left_anti")
    return answers[0].unionByName(answers[1]).unionByName(answers[2])


# ---------------------------------------------------------------- typed beginnings


def _comes_before(prob: str, w3: str) -> Column:
    """Whether a next word is likelier than the one in columns ``prob`` and ``w3``, in the order of suggestions."""
    likelier = (F.col("prob") > F.col(prob)) | (F.col("prob").isNotNull() & F.col(prob).isNull())
    return F.coalesce(likelier, F.lit(False)) | (F.col("prob").eqNullSafe(F.col(prob)) & (F.col("w3") < F.col(w3)))


def typing_suggestions(model: DataFrame, work: str, k: int = DEFAULT_K) -> DataFrame:
    """How many letters of each next word must be typed before it is among the ``k`` suggested, and its ``rank`` then.

    Suggestions are the pair's likeliest next words that start with what is typed. ``n_letters`` is 0 for words
    suggested at once; it and ``rank`` are null for words not suggested even when typed in full.

    Letters are typed one by one. Only next words whose beginning more than k words share go on to the next
    letter, and each map task hands on at most k + 1 words of a beginning. The few words left after
    ``TYPED_ONE_BY_ONE`` letters are ranked for all their longer beginnings at once.
    """
    left, found = model.select(*GRAM, "prob", F.lit(False).alias("placed")), []
    for letters in range(TYPED_ONE_BY_ONE + 1):
        typed = left.withColumn("beginning", F.substring("w3", 1, letters))
        same_start = Window.partitionBy(*PAIR, "beginning").orderBy(*continuation_order())
        best = typed.withColumn("rank", F.row_number().over(same_start).cast("bigint")).where(F.col("rank") <= k + 1)
        best = materialize(best, f"{work}/best{letters}")
        found.append(best.where((F.col("rank") <= k) & ~F.col("placed")).select(*GRAM, "prob", F.lit(letters).alias("n_letters"), "rank"))
        crowded = best.where(F.col("rank") > k).select(*PAIR, "beginning", F.col("prob").alias("next_prob"), F.col("w3").alias("next_w3"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, found)
        crowded = materialize(crowded, f"{work}/crowded{letters}")
        placed = F.col("placed") | _comes_before("next_prob", "next_w3")
        shared = typed.join(checked_broadcast(crowded), [*PAIR, "beginning"]).select(*GRAM, "prob", placed.alias("placed"))
        shared = materialize(shared, f"{work}/shared{letters}")
        none = [F.lit(None).cast("int").alias("n_letters"), F.lit(None).cast("bigint").alias("rank")]
        found.append(shared.where((F.length("w3") <= letters) & ~F.col("placed")).select(*GRAM, "prob", *none))
        left = shared.where(F.length("w3") > letters)

    typed = left.select("*", F.explode(F.sequence(F.lit(TYPED_ONE_BY_ONE + 1), F.length("w3"))).alias("n_letters"))
    beginning = F.substring("w3", F.lit(1), F.col("n_letters"))
    beginning = F.when(F.col("n_letters") <= LONGEST_PLAIN_BEGINNING, beginning).otherwise(F.sha2(beginning.cast("binary"), 256))
    same_start = Window.partitionBy(*PAIR, "n_letters", "beginning").orderBy(*continuation_order())
    typed = typed.withColumn("beginning", beginning).withColumn("rank", F.row_number().over(same_start).cast("bigint")).where(F.col("rank") <= k)
    later = typed.where(~F.col("placed")).select(*GRAM, "prob", F.struct("n_letters", "rank").alias("place"))
    never = left.where(~F.col("placed")).select(*GRAM, "prob", F.lit(None).cast(later.schema["place"].dataType).alias("place"))
    places = later.unionByName(never).groupBy(*GRAM).agg(F.max("prob").alias("prob"), F.min("place").alias("place"))
    found.append(places.select(*GRAM, "prob", "place.n_letters", "place.rank"))
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- whole phrases


def complete_phrases(model: DataFrame, contexts: DataFrame, work: str) -> DataFrame:
    """Each distinct requested word pair that the model has, completed into a phrase by its likeliest next words.

    The next word is that of the phrase's last two. A phrase ends where the model lacks these, or before a word
    that would repeat a word pair of the phrase. Returns ``w1``, ``w2``, ``phrase`` (words joined by spaces) and
    ``n_added``.

    Every step adds a word to all phrases that still grow, so there are as many steps as the longest phrase has
    words, and each joins the phrases left with one row for each word pair of the model.
    """
    spark = model.sparkSession
    following = top_next_words(model, 1, f"{work}/ranking").select(F.col("w1").alias("a"), F.col("w2").alias("b"), "w3")
    following = materialize(following, f"{work}/following")
    ends = [F.get("words", F.size("words") - i) for i in (2, 1)]

    asked = requested_pairs(contexts).withColumn("words", F.array(*PAIR))
    asked = checked_broadcast(materialize(asked, f"{work}/asked"))
    growing = following.join(asked, (F.col("a") == F.col("w1")) & (F.col("b") == F.col("w2"))).select(*PAIR, "words")
    steps = [f"{work}/added0"]
    growing = materialize(growing, steps[0])
    while not growing.isEmpty():
        last = checked_broadcast(growing.select("*", ends[0].alias("a"), ends[1].alias("b")))
        repeats = F.exists(F.sequence(F.lit(1), F.size("words") - 1), lambda i: (F.get("words", i - 1) == F.col("b")) & (F.get("words", i) == F.col("w3")))
        longer = following.join(last, ["a", "b"]).where(~repeats).select(*PAIR, F.concat("words", F.array("w3")).alias("words"))
        steps.append(f"{work}/added{len(steps)}")
        growing = materialize(longer, steps[-1])
    longest = spark.read.parquet(*steps).groupBy(*PAIR).agg(F.max(F.struct(F.size("words").alias("n"), "words")).alias("longest"))
    return longest.select(*PAIR, F.array_join("longest.words", " ").alias("phrase"), (F.col("longest.n") - 2).cast("bigint").alias("n_added"))


# ---------------------------------------------------------------- models by period


def next_words_over_time(folded: DataFrame, work: str, years: int = 100) -> DataFrame:
    """The likeliest next word of every word pair in each period of ``years`` years, with the one before.

    ``folded`` holds cleaned records with their fold. Each period is scored as a corpus of its own; records whose
    unit is not a year are left out. Returns ``period`` (its first year), ``w1``, ``w2``, ``next_word``, ``prob``,
    ``n_next`` and ``previous_word``, the next word in the latest earlier period that has the pair.

    All periods are counted in one scan and scored through one class table.
    """
    year = F.when(F.col("unit").rlike(r"\A[0-9]+\z"), F.col("unit").try_cast("int"))
    dated = folded.withColumn("period", (year - year % years).cast("int")).where("period is not null")
    counts = materialize(count_by_fold(dated, keys=["period"]), f"{work}/period_counts")

    by_fold = counts.select("period", F.expr("stack(2, 0, r0, r1, 1, r1, r0) AS (fold, r, r_other)"))
    stats = by_fold.groupBy("period", "fold", "r").agg(F.count("*").alias("n_r"), F.sum("r_other").cast("bigint").alias("t_r"))
    stats = materialize(stats, f"{work}/period_stats")
    totals = stats.groupBy("period").agg(F.sum("t_r").cast("bigint").alias("n"))
    scored = counts.join(checked_broadcast(materialize(totals, f"{work}/period_totals")), "period")
    for fold in (0, 1):
        one = stats.where(F.col("fold") == fold).select("period", F.col("r").alias(f"r{fold}"), F.col("n_r").alias(f"n{fold}"), F.col("t_r").alias(f"t{fold}"))
        scored = scored.join(checked_broadcast(one), ["period", f"r{fold}"])
    scored = scored.withColumn("prob", score_expr(F.col("n"), F.col("n0") + F.col("n1"), F.col("t0") + F.col("t1")))

    likeliest_first = F.struct(F.col("prob").isNull(), -F.col("prob"), "w3", "prob")
    best = scored.groupBy("period", *PAIR).agg(F.min(likeliest_first).alias("best"), F.count("*").alias("n_next"))
    best = best.select("period", *PAIR, F.col("best.w3").alias("next_word"), "best.prob", "n_next")
    return best.withColumn("previous_word", F.lag("next_word").over(Window.partitionBy(*PAIR).orderBy("period")))
