"""Whole texts encoded with the tokenizers library, one word at a time, common words once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np


class WordEncoder:
    """Ids of whole texts, equal to those that the library gives for them in one call.

    The library never joins characters across the space before a word, so a text's ids
    are those of its words. Words repeat far more often than texts: the first ``CACHED_WORDS`` different
    ones, which include the common ones, keep their ids. A text's other words go to the library together, and
    its ids are cut where a token begins with a space or ends a word. With ``keeps_spaces`` a word carries its
    leading space, and texts in which white space follows a space go to the library whole.
    """

    CACHED_WORDS = 500_000
    SIGNS = ".,;:!?"

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.keeps_spaces = len(self.tokenizer.encode(" a", add_special_tokens=False).tokens[0]) != len(
            self.tokenizer.encode("a", add_special_tokens=False).tokens[0]
        )
        space = self.tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
        vocabulary = self.tokenizer.get_vocab()
        self.parts_words = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, i in vocabulary.items():
            self.parts_words[i] = token.startswith(space) if self.keeps_spaces else token.endswith("</w>")
        self.signs = dict(zip(self.SIGNS, self._library(list(self.SIGNS))))
        self.words: dict = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _together(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one call for all of them if each begins (or ends) exactly one part of the ids."""
        text = " ".join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([" " + text if self.keeps_spaces else text], add_special_tokens=False)[0].ids, dtype="<u4")
        parts = np.flatnonzero(self.parts_words[ids])
        if len(parts) != len(words):
            return self._library([" " + w for w in words] if self.keeps_spaces else words)
        cuts = (4 * np.append(parts, len(ids)) if self.keeps_spaces else 4 * np.append(0, parts + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _new_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that are not in the cache and follow a space."""
        # Letters and a closing sign are always apart, so "word." is "word" and "."; newer letters may be unknown to the library.
        stems = {w: w[:-1] for w in words if w[-1:] in self.signs and w[:-1].isalpha() and max(w) < "\u0250"}
        known = self.words.get
        found = {w: ids for w in stems.values() if (ids := known(w)) is not None}
        missing = {stems.get(w, w) for w in words}.difference(found)
        # Without spaces in the ids only words of letters are sure to be one part each.
        joined = [w for w in missing if self.keeps_spaces or w.isalpha()]
        if joined:
            found.update(zip(joined, self._together(joined)))
            missing.difference_update(joined)
        if missing:
            found.update(zip(missing, self._library(list(missing))))
        for w, stem in stems.items():
            found[w] = found[stem] + self.signs[w[-1]]
        return found

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if not self.keeps_spaces:  # then all white space is the same
            text = text.replace("\n", " ").replace("\t", " ")
        words: list = text.split(" ")
        first = words[0]
        words[0] = (first,)  # it has no space before it
        ids = list(map(self.words.get, words))
        if None not in ids:
            return b"".join(ids)
        places = [i for i, x in enumerate(ids) if x is None]
        new = {words[i] for i in places}
        found: dict = {}
        if words[0] in new:
            found[words[0]] = self._library([first])[0]
            new.discard(words[0])
        if self.keeps_spaces and any(not w or w[0].isspace() for w in new):
            return self._library([text])[0]
        found.update(self._new_words(new))
        if len(self.words) < self.CACHED_WORDS:
            self.words.update(found)
        for i in places:
            ids[i] = found[words[i]]
        return b"".join(ids)


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: bytes) -> WordEncoder:
    """The worker process's encoder for this tokenizer, with the words that it has seen."""
    return WordEncoder(tokenizer_json)
