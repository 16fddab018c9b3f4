"""Example custom standardizers for company records. Each is a function applied to the entire column value."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array_except, array_join, lit, when

from linkframe.functions import text


def name_tokens(name: Column, stop_words: Sequence[str] = ()) -> Column:
    """Return the name's distinct upper-case tokens, with accents and stop words removed."""
    stop_word_array = lit(list(stop_words)).cast("array<string>")
    return text.to_string_set(
        array_except(text.tokenize_words(text.strip_marks(name)), stop_word_array)
    )


def name_key(name: Column, stop_words: Sequence[str] = ()) -> Column:
    """Join the name's tokens into a key that ignores case, accents and word order; null if there are no tokens."""
    return text.null_if_empty(array_join(name_tokens(name, stop_words), " "))


def name_grams(name: Column, stop_words: Sequence[str] = (), length: int = 5) -> Column:
    """Return the character n-grams of the name key."""
    return text.ngrams(name_key(name, stop_words), length)


def null_if_not_positive(number: Column) -> Column:
    """Replace zero and negative placeholder values with null."""
    return when(number > 0, number)


def null_if_incomplete(value: Column, fields: Sequence[str]) -> Column:
    """Return the struct as a single value, or null if any of ``fields`` is null."""
    return when(reduce(and_, (value[field].isNotNull() for field in fields)), value)
