"""Accuracy, stability, growth and comparison of models, and corrected redeliveries: laws and edge cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from heldout.operators import evaluation
from heldout.operators.cleaning import latest_records
from heldout.plans import build, jobs
from heldout.plans.build import count_corpus_lines
from heldout.workspace import run_folder

SCHEMA = "seq_key bigint, line string, shard string, landed_at timestamp"
DAY = [dt.datetime(2026, 2, d) for d in range(1, 8)]


def line(gram: str, year: object = 1990, count: object = 1) -> str:
    return f"{gram}\t{year}\t{count}\t1\t1"


def counts_of(spark, rows, job="evaluation-test"):
    lines = spark.createDataFrame(rows, SCHEMA)
    corrected = build.correct_redelivered_counts(lines, run_folder(spark, job))
    return {tuple(r[:3]): tuple(r[3:]) for r in corrected.scored_counts.collect()}


# Invented letters standing for words of a corpus.
FIRST = [(i, line(f"א ב {w}", 1990 + i, i + 1), "one", DAY[0]) for i, w in enumerate("גדהו")]
OTHER = [(i, line(f"א ב {w}", 1980, 5), "two", DAY[1]) for i, w in enumerate("גז")]


def test_redelivering_a_file_unchanged_alters_nothing(spark):
    once = counts_of(spark, FIRST + OTHER)
    again = [(k, text, shard, DAY[3]) for k, text, shard, _ in FIRST]
    assert counts_of(spark, FIRST + OTHER + again) == once
    assert counts_of(spark, FIRST + OTHER + again[2:] + OTHER) == once  # the last records only, and copies within a delivery
    plain = count_corpus_lines(spark.createDataFrame(FIRST + OTHER, SCHEMA), run_folder(spark, "evaluation-test"))
    assert {tuple(r[:3]): tuple(r[3:]) for r in plain.scored_counts.collect()} == once


def test_the_latest_line_of_a_record_decides(spark):
    changed = [(0, line("א ב ח", 1990, 7), "one", DAY[2]), (1, line("א ב ד", 1991, "many"), "one", DAY[2]), (2, "", "one", DAY[2])]
    late_old = [(0, line("א ב ט", 1990, 7), "one", dt.datetime(2026, 1, 1))]
    found = counts_of(spark, FIRST + changed + late_old)
    assert {k[2]: sum(v[:2]) for k, v in found.items()} == {"ח": 7, "ו": 4}
    latest = latest_records(spark.createDataFrame(FIRST + changed, SCHEMA))
    assert latest.count() == len(FIRST) and set(latest.columns) == set(SCHEMA.replace(",", "").split()[::2])


@pytest.mark.parametrize("rows", [[], [(0, "", "one", DAY[0])]])
def test_corpora_without_records(spark, rows):
    lines = spark.createDataFrame(rows, SCHEMA)
    work = run_folder(spark, "evaluation-test")
    assert counts_of(spark, rows) == {}
    accuracy = evaluation.next_word_accuracy(lines, f"{work}/a").collect()
    assert len(accuracy) == 8 and all(tuple(r)[1:] == (0, 0, None) for r in accuracy)
    assert evaluation.split_sensitivity(lines, f"{work}/s").count() == 0
    growth = [tuple(r) for r in evaluation.class_table_growth(lines, f"{work}/g").collect()]
    assert sorted(growth) == [(DAY[0], f, 0, 0, 0) for f in (0, 1)][: 2 * len(rows)]


def test_accuracy_equals_ranking_every_word(spark):
    rng = random.Random(2)
    letters = "אבגדהוזחטיכלמנ"
    rows = [
        (i, line(f"{rng.choice('אב')} {rng.choice('אבג')} {rng.choice(letters)}", rng.choice([1999, 2001, 2008, "2008 "]), rng.choice([-2, 0, 1, 3, 9])), "one", DAY[0])
        for i in range(400)
    ] + [(900, line("ת ת ת", 2008, 4), "one", DAY[0]), (901, "א ב א", "one", DAY[0])]
    lines = spark.createDataFrame(rows, SCHEMA)
    got = {r["outcome"]: (r["n_records"], r["occurrences"]) for r in evaluation.next_word_accuracy(lines, run_folder(spark, "evaluation-test")).collect()}

    trained = [r for r in rows if r[1].split("\t")[1:2] != ["2008"]]
    model = count_corpus_lines(spark.createDataFrame(trained, SCHEMA), run_folder(spark, "evaluation-test")).model.collect()
    pairs: dict = {}
    for r in sorted(model, key=lambda r: (r["prob"] is None, -(r["prob"] or 0), r["w3"])):
        pairs.setdefault((r["w1"], r["w2"]), []).append(r["w3"])
    expected = dict.fromkeys([*"12345", "lower", "unseen_word", "unknown_pair"], (0, 0))
    for _, text, _, _ in rows:
        gram, *rest = text.split("\t")
        if rest[:1] == ["2008"]:
            w1, w2, w3 = gram.split(" ")
            words = pairs.get((w1, w2))
            rank = words.index(w3) + 1 if words and w3 in words else None
            outcome = "unknown_pair" if not words else "unseen_word" if not rank else str(rank) if rank <= 5 else "lower"
            expected[outcome] = (expected[outcome][0] + 1, expected[outcome][1] + int(rest[1]))
    assert got == expected and all(n for o, (n, _) in expected.items() if o != "unseen_word")


def test_growth_ends_with_the_whole_class_table(spark, small_tables):
    growth = jobs.class_table_growth(spark, small_tables).collect()
    last = {r["fold"]: r for r in growth if r["landed_at"] == max(r["landed_at"] for r in growth)}
    stats = jobs.corpus_class_stats(spark, small_tables).collect()
    assert {f: r["n_classes"] for f, r in last.items()} == {f: sum(s["fold"] == f for s in stats) for f in (0, 1)}
    assert last[0]["n"] == sum(s["t_r"] for s in stats)
    ordered = sorted(growth, key=lambda r: (r["fold"], r["landed_at"]))
    assert all(a["n_trigrams"] <= b["n_trigrams"] for a, b in zip(ordered, ordered[1:]) if a["fold"] == b["fold"])


def test_sensitivity_brackets_the_model(spark, small_tables):
    scores = {tuple(r[:3]): r["prob"] for r in jobs.build_model(spark, small_tables).collect()}
    found = jobs.split_sensitivity(spark, small_tables).collect()
    assert len(found) == len(scores)
    places: dict = {}
    for r in found:
        assert r["prob_min"] <= scores[tuple(r[:3])] <= r["prob_max"] and r["prob_min"] <= r["prob_mean"] * (1 + 1e-12)
        places.setdefault((r["w1"], r["w2"]), []).append(r["n_top5"])
    assert all(sum(n) == 10 * min(len(n), 5) for n in places.values())


def test_swapped_models_give_mirrored_changes(spark):
    schema = "w1 string, w2 string, w3 string, prob double"
    old = spark.createDataFrame([("a", "b", "x", 0.2), ("a", "b", "y", 0.1), ("a", "", "x", None), ("c", "c", "x", 0.1)], schema)
    new = spark.createDataFrame([("a", "b", "x", 0.1), ("a", "b", "y", 0.1), ("a", "b", "a", 0.3), ("a", "", "x", 0.1), ("d", "d", "", 0.1)], schema)
    there = {tuple(r) for r in evaluation.compare_models(old, new).collect()}
    assert there == {("a", "b", "x", "a", 2, "changed"), ("a", "", "x", "x", 1, "same"), ("c", "c", "x", None, 0, "dropped"), ("d", "d", None, "", 0, "added")}
    mirrored = {"added": "dropped", "dropped": "added"}
    back = {(a, b, n, o, c, mirrored.get(s, s)) for a, b, o, n, c, s in map(tuple, evaluation.compare_models(new, old).collect())}
    assert back == there
