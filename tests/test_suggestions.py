"""Lookups with shorter contexts, typing suggestions, whole phrases and models by period: hand-made cases and laws."""

from __future__ import annotations

import random

from heldout.operators.suggestions import answer_with_backoff, complete_phrases, counts_by_context, next_words_over_time, typing_suggestions
from heldout.workspace import run_folder

MODEL = "w1 string, w2 string, w3 string, prob double"


def test_requests_fall_back_to_shorter_contexts(spark):
    models = [
        spark.createDataFrame([("a", "b", "c", 0.5), ("a", "b", "d", None)], MODEL),
        spark.createDataFrame([("", "b", "e", 0.2), ("", "b", "c", 0.4)], MODEL),
        spark.createDataFrame([("", "", "f", 0.1), ("", "", "c", 0.1)], MODEL),
    ]
    rows = [(1, "a", "b", None), (2, None, "b", 1), (3, "x", "b", 9), (4, "a", None, 1), (5, "x", "y", None), (6, "x", "y", 0), (7, "a", "b", -1)]
    requests = spark.createDataFrame(rows, "request_id bigint, w1 string, w2 string, k int")
    found = answer_with_backoff(models, requests, run_folder(spark, "suggestions-test"))
    assert sorted(tuple(r)[:4] for r in found.collect()) == [
        (1, 1, 2, "c"), (1, 2, 2, "d"), (2, 1, 1, "c"), (3, 1, 1, "c"), (3, 2, 1, "e"), (4, 1, 0, "c"), (5, 1, 0, "c"), (5, 2, 0, "f"),
    ]
    assert answer_with_backoff(models, requests.limit(0), run_folder(spark, "suggestions-test")).count() == 0


def test_shorter_contexts_add_up_the_counts(spark):
    counts = spark.createDataFrame([("a", "b", "c", 1, 2), ("x", "b", "c", 3, 0), ("x", "y", "c", 5, 5)], "w1 string, w2 string, w3 string, r0 bigint, r1 bigint")
    assert sorted(map(tuple, counts_by_context(counts, 1).collect())) == [("", "b", "c", 4, 2), ("", "y", "c", 5, 5)]
    assert [tuple(r) for r in counts_by_context(counts, 0).collect()] == [("", "", "c", 9, 7)]


def test_suggestions_for_every_typed_beginning(spark):
    rnd = random.Random(1)
    # Invented words; some share more letters than are compared one by one, one is empty, one lies outside the basic plane.
    words = {"".join(rnd.choices("אב\U00010900", k=rnd.randint(1, 5))) for _ in range(60)} | {"ג" * n for n in range(30, 40)} | {""}
    probs = {w: rnd.choice([None, 0.1, 0.2, 0.3]) for w in words}
    model = spark.createDataFrame([("a", "b", w, p) for w, p in probs.items()] + [("a", "c", "ד", 0.5)], MODEL)
    rows = typing_suggestions(model, run_folder(spark, "suggestions-test")).collect()
    got = {r.w3: (r.n_letters, r["rank"]) for r in rows if r.w2 == "b"}
    assert len(rows) == len(words) + 1 and [tuple(r)[2:] for r in rows if r.w2 == "c"] == [("ד", 0.5, 0, 1)]
    order = sorted(words, key=lambda w: (probs[w] is None, -(probs[w] or 0), w))
    want = {}
    for w in words:
        ranks = [[x for x in order if x.startswith(w[:n])].index(w) + 1 for n in range(len(w) + 1)]
        want[w] = next(((n, r) for n, r in enumerate(ranks) if r <= 5), (None, None))
    assert got == want


def test_words_told_apart_by_their_first_letters_are_not_ranked_for_all_beginnings(spark):
    # Invented words, each with a first letter of its own.
    model = spark.createDataFrame([("a", "b", f"{c}long", 0.5) for c in "cdefghij"], MODEL)
    found = typing_suggestions(model, run_folder(spark, "suggestions-test"))
    assert "Generate" not in found._jdf.queryExecution().toString()
    assert sorted((r.w3[0], r.n_letters, r["rank"]) for r in found.collect()) == [(c, 0, i + 1) for i, c in enumerate("cdefg")] + [(c, 1, 1) for c in "hij"]


def test_periods_do_not_affect_each_other(spark):
    schema = "unit string, w1 string, w2 string, w3 string, occurrences bigint, fold int"
    rows = [("1801", "a", "b", "c", 3, 0), ("1899", "a", "b", "c", 2, 1), ("1850", "a", "b", "d", 1, 1), ("2000", "a", "b", "d", 1, 0), ("2001", "a", "b", "d", 1, 1)]
    odd = [("", "a", "b", "x", 9, 0), (None, "a", "b", "x", 9, 0), ("99999999999", "a", "b", "x", 9, 0), ("-50", "a", "b", "x", 9, 0)]

    def found(records):
        out = next_words_over_time(spark.createDataFrame(records, schema), run_folder(spark, "suggestions-test")).collect()
        return {r.period: (r.next_word, r.prob, r.n_next, r.previous_word) for r in out}

    plain, more = found(rows + odd), found([*rows, ("1950", "a", "b", "e", 4, 0), ("1951", "a", "b", "e", 4, 1)])
    assert plain.keys() == {1800, 2000} and plain[1800][2:] == (2, None) and plain[2000][3] == plain[1800][0]
    assert more[1800] == plain[1800] and more[2000][:3] == plain[2000][:3] and more[2000][3] == more[1900][0] == "e"
    assert found(odd) == {}


def test_phrases_end_at_unknown_or_repeated_pairs(spark):
    rows = [("a", "b", "c", 0.5), ("a", "b", "x", 0.4), ("b", "c", "a", 0.1), ("c", "a", "b", 0.1), ("z", "z", "z", 0.1), ("q", "a", "b", 0.2)]
    rows += [("", "a", "", None), ("k", "l", "m", 0.1), ("k", "l", "a", 0.1), ("l", "a", "end", 0.1)]
    asked = [("a", "b"), ("a", "b"), ("q", "a"), ("z", "z"), ("", "a"), ("k", "l"), ("b", "x"), (None, "b"), ("a", None)]
    contexts = spark.createDataFrame(asked, "w1 string, w2 string")
    model = spark.createDataFrame(rows, MODEL)
    got = complete_phrases(model, contexts, run_folder(spark, "phrases-test"))
    assert sorted(map(tuple, got.collect())) == [
        ("", "a", " a ", 1), ("a", "b", "a b c a", 2), ("k", "l", "k l a end", 2), ("q", "a", "q a b c a", 3), ("z", "z", "z z", 0),
    ]
    assert complete_phrases(model, contexts.limit(0), run_folder(spark, "phrases-test")).count() == 0


def test_long_phrases_are_completed_to_their_end(spark):
    rows = [(f"w{i}", f"w{i + 1}", f"w{i + 2}", 0.1) for i in range(25)]
    contexts = spark.createDataFrame([("w0", "w1"), ("w20", "w21")], "w1 string, w2 string")
    got = complete_phrases(spark.createDataFrame(rows, MODEL), contexts, run_folder(spark, "phrases-test")).collect()
    assert {r.w1: (r.phrase, r.n_added) for r in got} == {s: (" ".join(f"w{i}" for i in range(int(s[1:]), 27)), 25 - int(s[1:])) for s in ("w0", "w20")}
