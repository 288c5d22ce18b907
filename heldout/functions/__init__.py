"""Column expressions shared by the operators: field parsing, alphabets, folds, text layouts."""

from heldout.functions.alphabets import HEBREW, UNICODE_LETTERS, only_letters
from heldout.functions.fields import (
    is_blank_line,
    parse_digits_long,
    parse_signed_long,
    field,
    gram_of,
    gram_word,
    has_three_words,
)
from heldout.functions.folds import fold_of

__all__ = [
    "HEBREW",
    "UNICODE_LETTERS",
    "only_letters",
    "is_blank_line",
    "parse_digits_long",
    "parse_signed_long",
    "field",
    "gram_of",
    "gram_word",
    "has_three_words",
    "fold_of",
]
