"""Scan of texts for licence notices, by the places of their rarest words.

All words of all notices form one index: where each word stands in which notice. One pass over the texts keeps
only the places of such words, and counts in how many texts each occurs. A notice's key phrases are then looked up by
their rarest word: each of its places in a text says where the whole phrase would start, and the other words,
rare ones first, must stand at the same distance. No text is compared with a notice whose rarest words it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import Run, read_table


class Notice(NamedTuple):
    """A licence notice: its label, its text, and the phrases in it without which it doesn't count."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def _name(label: str, phrase: str) -> Notice:
    return Notice(label, phrase, (phrase,))


# Names of licence families; every place where one stands is counted.
FAMILIES = (_name("mit", "MIT License"), _name("apache", "Apache License"), _name("gpl", "General Public License"))

# Opening words of the notices that the licences ask authors to put into their files.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
        ("Permission is hereby granted, free of charge", "to deal in the Software without restriction"),
    ),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        ("Apache License, Version 2.0",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        ("Redistribution and use in source and binary forms",),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("distribute this software for any purpose with or without fee",),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License, v. 2.0",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
    _name("gpl-2.0", "GNU General Public License, version 2"),
    _name("gpl-3.0", "GNU General Public License, version 3"),
    _name("lgpl", "GNU Lesser General Public License"),
    _name("agpl", "GNU Affero General Public License"),
    _name("bsl-1.0", "Boost Software License, Version 1.0"),
    _name("cc-by-4.0", "CC BY 4.0"),
    _name("cc-by-sa-4.0", "CC BY-SA 4.0"),
    _name("cc-by-nc-4.0", "CC BY-NC 4.0"),
)

# ASCII digits, letters (in lower case) and everything beyond ASCII belong to words; other bytes part them.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
CODE_BITS = 12  # a found word is its place in the text, then its number in the index
SLACK = 12  # words that may be missing or added between the key phrases of a notice


def words_of(text: str) -> list[bytes]:
    """Lower-case words of a text, in UTF-8."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


class NoticeIndex:
    """Numbers of all words in the notices, and notices and phrases spelled in these numbers."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.number: dict[bytes, int] = {}
        self.texts = [self._numbers(n.text) for n in notices]
        self.phrases = [[self._numbers(p) for p in n.key_phrases] for n in notices]
        self.starts = [[self._start(t, p) for p in ps] for t, ps in zip(self.texts, self.phrases)]
        if len(self.number) > 1 << CODE_BITS:
            raise ValueError(f"the notices have more than {1 << CODE_BITS} words")

    def _numbers(self, text: str) -> list[int]:
        return [self.number.setdefault(w, len(self.number)) for w in words_of(text)]

    @staticmethod
    def _start(text: list[int], phrase: list[int]) -> int:
        """Place of a key phrase in its notice."""
        for i in range(len(text) - len(phrase) + 1):
            if phrase and text[i : i + len(phrase)] == phrase:
                return i
        raise ValueError("every key phrase must have words and stand in its notice")


class Places:
    """Index words of many texts, one text after another, with wide gaps between them."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, found: np.ndarray, gap: int):
        ends = np.cumsum(sizes + gap)
        self.first = ends - sizes  # place of each text's first word
        self.place = (found >> CODE_BITS) + np.repeat(self.first, counts)
        self.word = found & ((1 << CODE_BITS) - 1)

    def standing(self, word: int, at: np.ndarray) -> np.ndarray:
        """Whether this word stands at each of the places."""
        i = np.minimum(np.searchsorted(self.place, at), max(len(self.place) - 1, 0))
        return (self.place[i] == at) & (self.word[i] == word) if len(self.place) else np.zeros(len(at), dtype=bool)

    def starts_of(self, phrase: list[int], weight: np.ndarray) -> np.ndarray:
        """All places where a phrase starts: from its rarest word on, each word narrows them down."""
        rare_first = sorted(range(len(phrase)), key=lambda i: -weight[phrase[i]])
        starts = self.place[self.word == phrase[rare_first[0]]] - rare_first[0]
        for i in rare_first[1:]:
            starts = starts[self.standing(phrase[i], starts + i)]
        return starts

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """Number of the text in which each place lies."""
        return np.searchsorted(self.first, places, side="right") - 1


def _matches(index: NoticeIndex, n: int, places: Places, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where notice ``n`` starts, judged by its first key phrase, and the weighted share of its words in place."""
    phrases, offsets = index.phrases[n], index.starts[n]
    found = places.starts_of(phrases[0], weight)
    for phrase, offset in zip(phrases[1:], offsets[1:]):
        others = places.starts_of(phrase, weight)
        expected = found + offset - offsets[0]
        found = found[np.searchsorted(others, expected - SLACK) < np.searchsorted(others, expected + SLACK, side="right")]
    share, total = np.zeros(len(found)), 0.0
    for i, word in enumerate(index.texts[n]):
        share += weight[word] * places.standing(word, found - offsets[0] + i)
        total += weight[word]
    return found, np.minimum(share / total, 1.0)


SCAN = "n_words long, n_places long, first_word long, last_word long, family_labels string, labels string, score double"


def scan_licences(docs: DataFrame, families: tuple[Notice, ...] = FAMILIES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs (doc_id, text)`` with the licences that each text names or grants.

    Words are runs of ASCII letters, digits and characters beyond ASCII; case counts beyond ASCII only. Returns for every row
    ``doc_id``; ``n_words``; ``n_places``, where the name of a licence family stands word for word, with the smallest and
    largest start ``first_word`` and ``last_word`` (from 0, null without one); ``family_labels`` of these and ``labels`` of
    these and all notices whose key phrases are present, sorted and joined by commas; and ``score``, the best match's
    share of words in place, weighted by rarity (0 without a match). A null text is empty. Extra columns are ignored.
    """
    spark, run = docs.sparkSession, Run(docs.sparkSession, "licences")
    index = NoticeIndex((*families, *notices))

    def find_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, found = [], []
            for text in b.column(1):
                words = words_of(text.as_py())
                numbers = np.fromiter(map(index.number.get, words, repeat(-1)), dtype=np.int64, count=len(words))
                at = np.flatnonzero(numbers >= 0)
                sizes.append(len(words))
                found.append(at << CODE_BITS | numbers[at])
            yield pa.record_batch([b.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "n_words", "found"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = run.save(texts.mapInArrow(find_words, "doc_id long, n_words long, found array<bigint>"), "words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_with = np.zeros(len(index.number), dtype=np.int64)
        for b in batches:
            words = b.column(0).flatten().to_numpy(zero_copy_only=False) & ((1 << CODE_BITS) - 1)
            row = np.repeat(np.arange(len(b)), pa.compute.list_value_length(b.column(0)).to_numpy(zero_copy_only=False))
            texts_with += np.bincount(np.unique(row << CODE_BITS | words) & ((1 << CODE_BITS) - 1), minlength=len(texts_with))
        yield pa.record_batch([pa.array(np.arange(len(texts_with))), pa.array(texts_with)], names=["word", "n"])

    frequency = np.zeros(len(index.number))
    for word, n in found.select("found").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        frequency[word] = n
    weight = np.log((found.count() + 1) / (frequency + 0.5))
    gap = 2 * max(map(len, index.texts)) + 2 * SLACK

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, words = b.column(1).to_numpy(), b.column(2)
            counts = pa.compute.list_value_length(words).to_numpy(zero_copy_only=False)
            places = Places(sizes, counts, words.flatten().to_numpy(zero_copy_only=False), gap)
            score, named = np.zeros(len(b)), [np.zeros(0, dtype=np.int64)]
            family_labels, labels = [set() for _ in range(len(b))], [set() for _ in range(len(b))]
            for n, notice in enumerate(index.notices):
                starts, share = _matches(index, n, places, weight)
                text = places.text_of(starts)
                np.maximum.at(score, text, share)
                for i in np.unique(text).tolist():
                    labels[i].add(notice.label)
                    if n < len(families):
                        family_labels[i].add(notice.label)
                if n < len(families):
                    named.append(starts)
            starts = np.sort(np.concatenate(named))
            text = places.text_of(starts)
            start = starts - places.first[text]
            n_places = np.bincount(text, minlength=len(b))
            last = np.cumsum(n_places)
            ends = [(int(start[z - k]), int(start[z - 1])) if k else (None, None) for k, z in zip(n_places.tolist(), last.tolist())]
            columns = [sizes, n_places, [e[0] for e in ends], [e[1] for e in ends]]
            texts = [[",".join(sorted(x)) for x in of] for of in (family_labels, labels)]
            arrays = [b.column(0), *[pa.array(c, pa.int64()) for c in columns], *[pa.array(t, pa.string()) for t in texts], pa.array(score)]
            yield pa.record_batch(arrays, names=["doc_id", *[c.split()[0] for c in SCAN.split(", ")]])

    return found.mapInArrow(match, f"doc_id long, {SCAN}")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or granted in each document."""
    found = scan_licences(read_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"n_places": "n_base", "family_labels": "base_labels"})
