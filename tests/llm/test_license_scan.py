"""Licence notices against a plain search of every text."""

from __future__ import annotations

import random
import re

import pytest

from heldout.llm.license_scan import FAMILIES, NOTICES, Notice, NoticeIndex, document_licences, scan_licences

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def slow_scan(text):
    """Number of words, starts of family names and their labels."""
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_every_place_of_a_family_name_is_found(spark):
    rng = random.Random(8)
    parts = ["MIT", "mit", "License", "license", "LICENSE", "Apache", "General", "Public", "general public license", "GNU", "é", "x1", ". ", "\x7f", "ß mit"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " \n", "MIT LicenseX", "ÉMIT License", "mit license", "license", "word " * 200_000 + "MIT License", "mit license " * 5000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "MIT License", "x"), (0, texts[0], "x")]
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(3)).collect()
    assert len(got) == len(rows)
    assert {(r[0], *r[1:6]) for r in got} == {(i, *slow_scan(t)) for i, t, _ in rows}
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"]) for r in got)


@pytest.fixture(scope="module")
def labels(spark):
    mit, bsd = NOTICES[0].text, next(n.text for n in NOTICES if n.label == "bsd")
    texts = {
        1: f"# Copyright\n{mit}, including...",
        2: mit.replace("associated", "all associated"),
        3: mit.split(" to deal in")[0],  # its second key phrase is missing
        4: "Licensed under CC BY-NC 4.0.",
        5: f"{bsd} / {mit}",
        6: "This work is licensed under the GNU General Public License, version 3.",
        7: "permission is hereby granted. free of charge",
        8: "to deal in the Software without restriction " * 3,
    }
    return {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}


def test_notices_need_their_key_phrases_in_place(labels):
    found = {i: x for i, (x, _) in labels.items()}
    assert found == {1: "mit", 2: "mit", 3: "", 4: "cc-by-nc-4.0", 5: "bsd,mit", 6: "gpl,gpl-3.0", 7: "", 8: ""}
    assert labels[1][1] == pytest.approx(1) and 0.2 < labels[2][1] < 1


def test_documents_without_rows_and_wrong_notices(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError, match="key phrase"):
        NoticeIndex((Notice("x", "some words", ("other words",)),))
    assert len({n.label for n in FAMILIES}) == len(FAMILIES)


def test_documents_table(spark, data_dir):
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in document_licences(spark, f"{data_dir}/sf0.01").collect()}
    texts = dict(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    assert got == {i: slow_scan(t) for i, t in texts.items()}
