"""Tokenization and normalization of airport names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    translate,
    when,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Words that appear in most names and so do not help identify an airport.
STOP_WORDS = ("airport", "international")

# Latin letters with a stroke, which Unicode does not decompose into a base letter and a combining mark.
STROKED_LETTERS = {"ø": "o", "đ": "d", "ħ": "h", "ł": "l"}


def tokenize_name(name: Column) -> Column:
    """Split a name into distinct lowercase tokens in order of appearance, excluding stop words."""
    tokens = regexp_extract_all(lower(name), lit(WORD_PATTERN), 0)
    return array_except(tokens, lit(list(STOP_WORDS)))


def sorted_tokens(name: Column) -> Column:
    """Return a name's sorted tokens, so that names differing only in case, spacing or word order compare equal."""
    return sort_array(tokenize_name(name))


def trigram_set(tokens: Column) -> Column:
    """Return the sorted, distinct character trigrams of the concatenated tokens, padded to mark the start and end."""
    padded_text = when(
        size(tokens) > 0, concat(lit("  "), array_join(tokens, ""), lit(" "))
    )
    return sort_array(
        array_distinct(regexp_extract_all(padded_text, lit("(?=(...))."), 1))
    )


def strip_accents(text: Column) -> Column:
    """Lowercase text and remove both precomposed and combining accents from Latin letters."""
    ascii_map = dict(STROKED_LETTERS)
    for letter in map(chr, range(0xE0, 0x250)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and base.isascii() and base.islower():
            ascii_map[letter] = base
    without_marks = regexp_replace(lower(text), r"\p{InCombiningDiacriticalMarks}", "")
    return translate(without_marks, "".join(ascii_map), "".join(ascii_map.values()))
