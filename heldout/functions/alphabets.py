"""Alphabets a trigram's words may be drawn from.

An alphabet is a Java regular-expression character class body (the part between
``[`` and ``]``), so any set of code points or Unicode properties can be passed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 27 Hebrew letters, alef U+05D0 through tav U+05EA, final forms included.
HEBREW = "\\x{05D0}-\\x{05EA}"

# Any Unicode letter (general category L), for text that is not a Hebrew corpus.
UNICODE_LETTERS = "\\p{L}"


def only_letters(text: Column, alphabet: str = HEBREW) -> Column:
    """True when every character of ``text`` lies in ``alphabet``; the empty string passes.

    ``\\A`` and ``\\z`` anchor the whole string: Java's ``$`` would also accept a
    trailing line feed.
    """
    return text.rlike(f"\\A[{alphabet}]*\\z")


def words_only_letters(w1: Column, w2: Column, w3: Column, alphabet: str = HEBREW) -> Column:
    """True when all characters of the three words lie in ``alphabet``."""
    return only_letters(F.concat(w1, w2, w3), alphabet)
