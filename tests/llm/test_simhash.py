"""SimHash groups against a brute-force comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from heldout.llm.simhash import close_pairs, fingerprint, fingerprint_links, near_duplicate_groups, simhash_groups
from heldout.llm.components import connected_components
from heldout.llm.storage import Run


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(ids, fps, max_bits):
    group = list(range(len(fps)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= max_bits:
                group[root(i)] = root(j)
    members = {}
    for i in range(len(fps)):
        members.setdefault(root(i), []).append(ids[i])
    return {d: min(m) for m in members.values() for d in m}


def test_fingerprint_equals_definition():
    for text in ["", None, " \t\n", "One", "one two", "A b C d e", "é É x y z é É x", "a b c\x0bd\x0ce f"]:
        if text and "\x0b" in text:
            assert fingerprint(text) == slow_fingerprint(text.replace("\x0b", " ").replace("\x0c", " "))
        else:
            assert fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5])
def test_bit_sliced_pairs_equal_all_pairs(max_bits):
    rnd = np.random.default_rng(max_bits)
    base = rnd.integers(0, 2**63, 7, dtype=np.uint64)
    fps = base[rnd.integers(0, 7, 400)]
    for _ in range(4):
        fps = fps ^ (np.uint64(1) << rnd.integers(0, 64, 400).astype(np.uint64))
    ends = np.repeat([1, 3, 150, 400], [1, 2, 147, 250])
    got = set(zip(*(x.tolist() for x in close_pairs(fps, ends, max_bits))))
    want = {(i, j) for i in range(400) for j in range(i + 1, ends[i]) if (int(fps[i]) ^ int(fps[j])).bit_count() <= max_bits}
    assert got == want


@pytest.mark.parametrize("largest_bucket", [2, 2048])
@pytest.mark.parametrize("max_bits", [2, 3])
def test_links_connect_every_close_pair(spark, max_bits, largest_bucket):
    rnd = random.Random(3)
    fps = set()
    for _ in range(30):
        f = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 2, 12])):
            fps.add(f)
            f ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    run = Run(spark, "links-test")
    links = fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits, run, largest_bucket)
    got = {r.node: r.component for r in connected_components(links, run).collect()}
    want = slow_groups(signed, [f % 2**64 for f in signed], max_bits)
    assert {f: got.get(f, f) for f in signed} == want


def test_odd_rows_and_clashing_columns(spark):
    rows = [(5, None), (3, ""), (9, "  \n"), (4, "same words here again"), (2, "SAME words here AGAIN"), (2, "same words here again"), (None, "lone")]
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], "doc_id long, text string, fp int, component_id int, a int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (4, 2), (2, 2), (2, 2), (None, None)], key=str)
    assert simhash_groups(docs.limit(0)).count() == 0


def test_all_documents_match_brute_force(spark, small_tables):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(spark, small_tables).collect()}
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    fps = [slow_fingerprint(d.text) for d in docs]
    groups = slow_groups([d.doc_id for d in docs], fps, 2)
    assert got == {d.doc_id: (f"{f:016x}", groups[d.doc_id]) for d, f in zip(docs, fps)}
