"""The scores of random small corpora equal a plain-Python reading of the definitions."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from heldout.operators import counting, ranking
from heldout.plans import build as plan
from heldout.workspace import run_folder

WORDS = ["א", "ב", "ג", "אב", ""]
records = st.lists(
    st.tuples(
        st.sampled_from(WORDS),
        st.sampled_from(WORDS),
        st.sampled_from(WORDS),
        st.sampled_from(["1999", "2000", "2001", "2008"]),
        st.integers(min_value=0, max_value=6),
    ),
    min_size=1,
    max_size=40,
)


def python_model(rows, seed=42):
    """Counts, classes and scores computed one record at a time."""
    r = defaultdict(lambda: [0, 0])
    for w1, w2, w3, unit, occ in rows:
        digest = hashlib.md5(f"{seed} {unit} {w1} {w2} {w3}".encode()).hexdigest()
        fold = 0 if digest[0] < "8" else 1
        r[(w1, w2, w3)][fold] += occ
    n = sum(a + b for a, b in r.values())
    n_r = Counter()
    t_r = Counter()
    for a, b in r.values():
        n_r[(0, a)] += 1
        t_r[(0, a)] += b
        n_r[(1, b)] += 1
        t_r[(1, b)] += a
    model = {}
    for g, (a, b) in r.items():
        n_sum = n_r[(0, a)] + n_r[(1, b)]
        t_sum = t_r[(0, a)] + t_r[(1, b)]
        denominator = float(n) * float(n_sum)
        model[g] = None if denominator == 0 else float(t_sum) / denominator
    return model


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_scores_equal_the_definitions(spark, rows):
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, unit string, occurrences bigint")
    b = plan.counts_and_stats(counting.count_by_fold(counting.assign_folds(df)), run_folder(spark, "brute"))
    got = {(r.w1, r.w2, r.w3): r.prob for r in b.model.collect()}
    assert got == python_model(rows)
    expected_top = {}
    by_pair = defaultdict(list)
    for (w1, w2, w3), p in python_model(rows).items():
        by_pair[(w1, w2)].append((w3, p))
    for (w1, w2), items in by_pair.items():
        items.sort(key=lambda x: (x[1] is None, -(x[1] or 0.0), x[0].encode("utf-8")))
        for rank, (w3, _) in enumerate(items[:2], start=1):
            expected_top[(w1, w2, w3)] = rank
    top = {(r.w1, r.w2, r.w3): r.rank for r in ranking.top_next_words(b.model, 2).collect()}
    assert top == expected_top
