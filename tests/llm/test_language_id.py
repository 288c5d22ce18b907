"""Language identification: gradients by finite differences, held-out accuracy, odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from pyspark.sql import functions as F

from heldout.llm.language_id import LanguageModel, Reader, identified_languages, language_of, to_matrix, train_on_corpus


def test_backpropagation_equals_finite_differences():
    model = LanguageModel.train(["ab", "cde", "f"], ["x", "y", "z"], np.ones(3), hidden=3, steps=2)
    model.weights = [w.astype(np.float64) for w in model.weights]
    chars, sizes = to_matrix([b"ab", b"cde", b"f", b"eda"])
    label = np.array([0, 1, 2, 1])
    names = [w.decode() for w in (b"ab", b"cde", b"f", b"eda")]

    def loss():
        out = model.label_words(names)
        return -out[np.arange(4), label].sum() / out[:, -1].sum()

    for w, g in zip(model.weights, model._gradients(chars, sizes, label)):
        i = np.unravel_index(np.argmax(np.abs(g)), g.shape)
        w[i] += 1e-2
        high = loss()
        w[i] -= 2e-2
        low = loss()
        w[i] += 1e-2
        assert abs((high - low) / 2e-2 - g[i]) < 2e-2 * abs(g[i]) + 1e-4


def test_training_reads_long_words_to_their_end():
    model = LanguageModel.train(["a" * 32 + "b" * 40, "a" * 32 + "c" * 40], ["x", "y"], np.ones(2), steps=60)
    assert [language for language, _ in Reader(model).read(["bbbb", "cccc"])] == ["x", "y"]


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = identified_languages(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) / len(unseen) > 0.97


def test_odd_rows_and_long_words(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de", 0.0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = train_on_corpus(docs)
    odd = [(1, None), (2, ""), (3, "12 34 --"), (None, "the dog"), (4, "hund" * 50_000), (4, "the dog"), (4, "the dog")]
    got = spark.createDataFrame(odd, "doc_id long, text string").select("doc_id", "text", language_of(F.col("text"), model).alias("l")).collect()
    assert [r.l.lang_pred for r in got if r.doc_id in (1, 2, 3)] == ["und"] * 3
    assert [r.l.lang_pred for r in got if r.text == "the dog"] == ["en"] * 3
    assert [r.l.lang_pred for r in got if r.text and len(r.text) > 100] == ["de"]
    nothing = train_on_corpus(docs.limit(0))
    assert nothing.languages == [] and list(Reader(nothing).read(["text"])) == [("und", 0.0)]


def test_every_labelled_document_teaches_the_model(spark):
    hashed = spark.range(1500).where("crc32(cast(cast(id as string) as binary)) % 4 <> 2").orderBy(F.xxhash64("id"))
    ids = [r.id for r in hashed.collect()]
    unlike = {"en": "the cat", "de": "der hund"}
    labels = {i: "en" if i % 2 else "de" for i in ids}

    def weights(changed):
        rows = [(i, "new" if i == changed else unlike[labels[i]], labels[i]) for i in ids]
        return train_on_corpus(spark.createDataFrame(rows, "doc_id long, text string, lang string")).weights

    before = weights(None)
    for changed in (ids[0], ids[-1]):
        assert any((a != b).any() for a, b in zip(before, weights(changed)))
