"""Tokenization, search terms and trigrams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STOP_WORDS = "a an and at by for from in is of on or the to with".split()
SUFFIXES = ("ing", "ed", "s")
MIN_STEM_LENGTH = 3

# Equivalent to [\p{L}\p{Nd}], but needs only one table lookup.
_WORD = r"\p{javaLetterOrDigit}+"


def tokenize(text: Column | str) -> Column:
    """Split `text` into lowercase tokens of consecutive letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def term(word: Column) -> Column:
    """Strip one of `SUFFIXES` from `word` if the stem is long enough; null for stop words."""
    result = F.when(word.isin(STOP_WORDS), None)
    for suffix in SUFFIXES:
        stem_length = F.char_length(word) - len(suffix)
        result = result.when(
            word.endswith(suffix) & (stem_length >= MIN_STEM_LENGTH),
            F.left(word, stem_length),
        )
    return result.otherwise(word)


def expand_search_term(search_term: Column) -> Column:
    """Return all words that stem to `search_term`."""
    candidates = F.array(
        search_term, *(F.concat(search_term, F.lit(suffix)) for suffix in SUFFIXES)
    )
    return F.filter(candidates, lambda word: term(word) == search_term)


def trigrams(word: Column | str) -> Column:
    """Return a word's distinct code point trigrams, padded with two spaces before and one after."""
    padded = F.concat(F.lit("  "), word, F.lit(" "))
    all_trigrams = F.regexp_extract_all(padded, F.lit("(?s)(?=(...))."), 1)
    return F.array_distinct(all_trigrams)
