"""Trigram records from raw documents, checked against a plain-Python count of the same texts."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from heldout.operators import counting, documents
from heldout.plans import build as plan
from heldout.plans import jobs
from heldout.workspace import materialize, run_folder

# Texts made up for the test: odd spacing, line breaks, punctuation, mixed scripts,
# a repeated trigram, too-short and empty texts, and a missing text.
DOCS = [
    (1, "the cat sat on the mat the cat sat"),
    (2, "  leading\tand\ttabs\r\nand lines  "),
    (3, "two words"),
    (4, ""),
    (5, None),
    (6, "Él dijo: «hola» a María y a José"),
    (7, "a b c a b c a b c"),
    (8, "שלום עולם ומלואו שלום"),
    (9, "x y z w"),
]


def python_records():
    out = Counter()
    for doc_id, text in DOCS:
        tokens = re.findall(r"[^ \t\r\n]+", text or "")
        for i in range(len(tokens) - 2):
            out[(" ".join(tokens[i : i + 3]), str(doc_id))] += 1
    return out


def test_records_match_a_plain_count(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    got = {(r.ngram, r.unit): r.occurrences for r in documents.extract_ngram_records(docs).collect()}
    assert got == dict(python_records())


def test_documents_in_one_row_are_counted_without_a_shuffle(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    assert "Exchange" not in documents.extract_ngram_records(docs)._jdf.queryExecution().toString()


def test_rows_that_share_an_id_are_one_document(spark):
    rows = [(1, "a b c a b c"), (1, "a b c"), (None, "x y z"), (None, "x y z w"), (2, "a b c"), (3, None), (3, "p q")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r.ngram, r.unit, r.occurrences) for r in documents.extract_ngram_records(docs).collect()), key=str)
    assert got == sorted(
        [("a b c", "1", 3), ("b c a", "1", 1), ("c a b", "1", 1), ("x y z", None, 2), ("y z w", None, 1), ("a b c", "2", 1)], key=str
    )


def test_profile_counts_records_of_rows_that_share_an_id(spark, tmp_path):
    rows = [(1, "a b c a b c"), (1, "a b c 4"), (2, "a b c")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    profile = jobs.documents_build_profile(spark, str(tmp_path)).first()
    assert (profile.n_records, profile.n_kept, profile.n, profile.n_trigrams, profile.n_pairs) == (5, 4, 6, 3, 3)


def test_documents_model_counts_equal_record_counts(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    build = plan.build_documents_model(docs, run_folder(spark, "documents-test"))
    letters = re.compile(r"^\w+$")
    records = [
        (ngram.split(" "), unit, occ)
        for (ngram, unit), occ in python_records().items()
        if all(letters.match(w) and not any(ch.isdigit() or ch == "_" for ch in w) for w in ngram.split(" "))
    ]
    rows = [(*words, unit, occ) for words, unit, occ in records]
    folded = counting.assign_folds(
        spark.createDataFrame(rows, "w1 string, w2 string, w3 string, unit string, occurrences bigint")
    )
    expected = sorted(tuple(r) for r in counting.count_by_fold(folded).collect())
    assert sorted(tuple(r) for r in build.counts.collect()) == expected


def test_counting_tasks_do_not_grow_with_the_documents(spark, monkeypatch):
    monkeypatch.setattr(documents, "COUNTED_BYTES", 1 << 12)
    folder = run_folder(spark, "many-documents")
    words = F.transform(F.sequence(F.lit(0), F.lit(40)), lambda i: F.translate((F.col("id") * 41 + i).cast("string"), "0123456789", "abcdefghij"))
    made = spark.range(2000).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    docs = materialize(made.repartition(1), f"{folder}/documents")
    parts, scan = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(parts, None), spark.conf.get(scan)
    wanted = documents.counting_settings(docs)
    assert int(wanted[parts]) > int(spark.conf.get("spark.sql.shuffle.partitions")) and wanted[scan] == str(1 << 12)
    build = plan.build_documents_model(docs, f"{folder}/build")
    assert (spark.conf.get(parts, None), spark.conf.get(scan)) == before
    assert (build.counts.count(), build.n) == (2000 * 39, 2000 * 39)
