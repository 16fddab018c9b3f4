"""Text cleaning shared by the standardizers."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    decode,
    expr,
    floor,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    translate,
    unhex,
    upper,
    when,
)

# The space and every control character below it.
_PADDING = "".join(map(chr, range(0x21)))

# Canonical decompositions end with the compatibility ideographs, just below this code point.
_DECOMPOSABLE_END = 0x30000

# Hangul syllables decompose algorithmically instead of by table lookup (Unicode Standard, section 3.12).
_HANGUL_SYLLABLE = r"[\x{AC00}-\x{D7A3}]"
_FIRST_SYLLABLE = 0xAC00
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_NO_TAIL = 0x11A7
_VOWELS, _TAILS = 21, 28


def strip_padding(text: Column) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return btrim(text, lit(_PADDING))


def clean_name(text: Column) -> Column:
    """Trim and uppercase a name, preserving inner spaces, punctuation and accents."""
    return upper(strip_padding(text))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return get(array_remove(array(text), ""), 0)


def to_string_set(strings: Column) -> Column:
    """Return an array's distinct non-empty strings in ascending order, or an empty array for null input."""
    missing = expr("array(CAST(NULL AS STRING), '')")
    return coalesce(sort_array(array_except(strings, missing)), array())


def clean_names(names: Column) -> Column:
    """Clean and deduplicate an array of names."""
    return to_string_set(transform(names, clean_name))


def identifier(text: Column) -> Column:
    """Keep only ASCII letters and digits, uppercased. An all-zero placeholder becomes the empty string."""
    return regexp_replace(upper(regexp_replace(text, r"\P{Alnum}", "")), r"\A0+\z", "")


def tokenize_words(text: Column) -> Column:
    """Split text into uppercase tokens of letters, combining marks and numbers, preserving order."""
    return regexp_extract_all(upper(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def strip_marks(text: Column) -> Column:
    """Apply NFD normalization and drop combining marks. Letters that do not decompose, such as Ø, are kept."""
    composed, bases = _build_base_letter_mapping()
    decomposed = array_join(
        transform(regexp_extract_all(text, lit("(?s)."), 0), _decompose_hangul), ""
    )
    letters = when(text.rlike(_HANGUL_SYLLABLE), decomposed).otherwise(text)
    return regexp_replace(translate(letters, composed, bases), r"\p{M}+", "")


def ngrams(text: Column, length: int) -> Column:
    """Return the distinct n-grams of ``length`` code points. Shorter text yields itself; null input returns null."""
    pattern = rf"(?s)(?=(.{{{length}}}|\A.+))."
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))


def phone_number(text: Column, digits: int = 10) -> Column:
    """Return the last ``digits`` ASCII digits as a bigint, or null if there are too few or all are zero."""
    suffix = regexp_extract(
        regexp_replace(text, "[^0-9]+", ""), rf"(?!0{{{digits}}})[0-9]{{{digits}}}\z", 0
    )
    return suffix.try_cast("bigint")


def email_address(text: Column) -> Column:
    """Trim and lowercase an email address. Return null if it does not contain '@'."""
    return when(text.contains("@"), lower(strip_padding(text)))


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Return all characters with a table-based canonical decomposition, and each decomposition's first character."""
    decomposable = filter(unicodedata.decomposition, map(chr, range(_DECOMPOSABLE_END)))
    bases = {char: unicodedata.normalize("NFD", char)[0] for char in decomposable}
    mapping = {char: base for char, base in bases.items() if base != char}
    return "".join(mapping), "".join(mapping.values())


def _decompose_hangul(char: Column) -> Column:
    """Decompose a Hangul syllable into its two or three jamo. Other characters are returned unchanged."""

    def to_char(code_point: Column) -> Column:
        return decode(unhex(F.hex(code_point)), "UTF-16BE")

    index = F.ascii(char) - _FIRST_SYLLABLE
    lead = to_char(floor(index / (_VOWELS * _TAILS)) + _FIRST_LEAD)
    vowel = to_char(floor(index / _TAILS) % _VOWELS + _FIRST_VOWEL)
    tail = when(index % _TAILS > 0, to_char(index % _TAILS + _NO_TAIL))
    return when(
        char.rlike(_HANGUL_SYLLABLE), concat_ws("", lead, vowel, tail)
    ).otherwise(char)
