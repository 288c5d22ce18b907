"""Trigram records from raw documents, for text that is not a ready-made n-gram corpus.

Tokens are maximal runs of characters other than space, tab, carriage return and
line feed; case, punctuation and Unicode are kept. Every three consecutive tokens
of a document form a trigram and the document id is the record's unit.

Tokenising and windowing are higher-order array functions evaluated in the JVM,
one document per row, so a long document never leaves its task until its
trigrams are emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.functions.alphabets import UNICODE_LETTERS, words_only_letters
from heldout.functions.folds import fold_of
from heldout.operators.counting import fold_sums
from heldout.operators.estimation import estimated_bytes
from heldout.workspace import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, materialize, run_folder, spread_small_input

# Maximal runs of characters other than space, tab, carriage return and line feed.
TOKEN = "[^ \\t\\r\\n]+"
# Text makes many times its size in trigrams, nearly all different. A task that counts those of so many bytes of
# input, or sums one of as many parts, keeps them in memory.
COUNTED_BYTES = 16 << 20
# Sizes from here on are Spark's way of saying that it doesn't know.
UNKNOWN_BYTES = 1 << 50


def document_trigrams(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per trigram position: ``unit`` (the document id in decimal), ``w1, w2, w3``."""
    tokens = F.regexp_extract_all(F.col(text_col), F.lit(TOKEN), 0)
    with_tokens = docs.select(F.col(id_col).cast("string").alias("unit"), tokens.alias("_t"))
    # Windows start at tokens 1 .. size - 2; texts of fewer than three tokens give none.
    n = F.greatest(F.size("_t") - 2, F.lit(0))
    windows = F.arrays_zip(
        F.slice("_t", 1, n).alias("w1"), F.slice("_t", 2, n).alias("w2"), F.slice("_t", 3, n).alias("w3")
    )
    return with_tokens.select("unit", F.inline(windows))


def _row_records(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Records of each row by itself: its trigrams are sorted, so that equal ones stand together, and counted in place."""
    tokens = docs.select(F.col(id_col).cast("string").alias("unit"), F.regexp_extract_all(F.col(text_col), F.lit(TOKEN), 0).alias("_t"))
    n = F.size("_t")
    gram = lambda i: F.concat_ws(" ", F.get("_t", i), F.get("_t", i + 1), F.get("_t", i + 2))
    grams = tokens.where(n > 2).select("unit", F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), gram)).alias("_g"))
    new = lambda i: (i == 0) | (F.get("_g", i) != F.get("_g", i - 1))
    firsts = grams.select("unit", "_g", F.filter(F.sequence(F.lit(0), F.size("_g") - 1), new).alias("_first"))
    after = lambda i: F.coalesce(F.get("_first", i + 1), F.size("_g"))
    record = lambda at, i: F.struct(F.get("_g", at).alias("ngram"), (after(i) - at).cast("bigint").alias("occurrences"))
    return firsts.select("unit", F.inline(F.transform("_first", record))).select("ngram", "unit", "occurrences")


def extract_ngram_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Records ``ngram, unit, occurrences``: each distinct trigram of each document, counted.

    A document in one row is counted within that row, without a shuffle. Only rows that share their id
    (missing ids count as one) are summed across rows.
    """
    unit = F.col(id_col).cast("string")
    shared = docs.groupBy(unit.alias("_shared")).agg(F.count("*").alias("_rows")).where("_rows > 1").select("_shared")
    shared = materialize(shared, f"{run_folder(docs.sparkSession, 'shared-ids')}/shared")
    n_shared = shared.count()
    if not n_shared:
        return _row_records(docs, id_col, text_col)
    if n_shared <= BROADCAST_ROW_LIMIT and estimated_bytes(shared) <= BROADCAST_BYTE_LIMIT:
        shared = F.broadcast(shared)
    same = unit.eqNullSafe(F.col("_shared"))
    parts = _row_records(docs.join(shared, same, "left_semi"), id_col, text_col)
    summed = parts.groupBy("ngram", "unit").agg(F.sum("occurrences").alias("occurrences"))
    return _row_records(docs.join(shared, same, "left_anti"), id_col, text_col).unionByName(summed)


def folded_document_positions(
    docs: DataFrame, alphabet: str = UNICODE_LETTERS, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Kept trigram positions with their record's fold and an occurrence of 1 each.

    The fold depends only on (seed, document, trigram), so every position of one
    record lands in the record's fold. Summing positions per trigram and fold thus
    equals summing per-document records, without first grouping by document.
    """
    positions = document_trigrams(spread_small_input(docs), id_col, text_col)
    kept = positions.where(words_only_letters(F.col("w1"), F.col("w2"), F.col("w3"), alphabet))
    return kept.select(
        "w1",
        "w2",
        "w3",
        "unit",
        F.lit(1).cast("bigint").alias("occurrences"),
        fold_of(seed, F.col("unit"), F.col("w1"), F.col("w2"), F.col("w3")).alias("fold"),
    )


def counting_settings(docs: DataFrame) -> dict[str, str]:
    """Spark settings under which tasks that count the trigrams of ``docs`` don't grow with the input, and so don't spill."""
    conf = docs.sparkSession.conf
    size = estimated_bytes(docs)
    parts = 0 if size >= UNKNOWN_BYTES else size // COUNTED_BYTES
    return {
        "spark.sql.files.maxPartitionBytes": str(COUNTED_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(max(parts, int(conf.get("spark.sql.shuffle.partitions")))),
    }


def count_document_positions(folded: DataFrame) -> DataFrame:
    """Fold counts per trigram, whose words travel through the shuffle as one string (words hold no spaces)."""
    gram = F.concat_ws(" ", "w1", "w2", "w3").alias("gram")
    counts = folded.select(gram, "fold", "occurrences").groupBy("gram").agg(*fold_sums(folded))
    first_two = F.substring_index("gram", " ", 2)
    return counts.select(
        F.substring_index("gram", " ", 1).alias("w1"),
        F.substring_index(first_two, " ", -1).alias("w2"),
        F.substring_index("gram", " ", -1).alias("w3"),
        "r0",
        "r1",
    )
