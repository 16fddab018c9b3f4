"""Format-preserving keyed permutations as column expressions.

A value is a list of symbols, each with its own radix. The symbols at even and odd positions form the two halves of a
Feistel network (Black and Rogaway, 2002): each round adds a keyed hash of one half to the other, modulo the radices.
For any hash function, this is a bijection on the lists with those radices, and subtraction inverts it.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    split,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

NUM_ROUNDS = 10

# Each symbol hashes the entire other half. Above this length, it hashes a digest of that half to keep the cost linear.
_LONG_LIST_THRESHOLD = 600

# Each character is replaced by one from the same alphabet, preserving case.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
ALPHANUMERIC = "0-9A-Za-zÀ-ÖØ-Þà-öø-þΑ-ΡΣ-Ωα-ρσ-ωЁА-яё"


@dataclass(frozen=True)
class FeistelCipher:
    """Permutations keyed by ``secret``. Set ``inverse`` to decrypt. Each ``tweak`` gives independent permutations."""

    secret: str = field(repr=False)
    tweak: str = ""
    inverse: bool = False

    def symbols(self, symbols: Column, radices: Column) -> Column:
        """Apply the cipher to an array of ints, each in ``[0, radix)`` for the radix at its position."""
        key = lit(sha256(f"{self.tweak}\0{self.secret}".encode()).hexdigest()[:32])
        round_order = list(range(NUM_ROUNDS))

        def apply_round(state: Column, round_idx: Column, bases: Column) -> Column:
            source_half = array_join(
                F.filter(state, lambda _, position: (position + round_idx) % 2 == 1),
                ",",
            )

            def shift_symbol(symbol: Column, position: Column, seed: Column) -> Column:
                digest = sha2(concat_ws("/", seed, position), 256)
                shift = conv(substring(digest, 1, 12), 16, 10).cast("bigint")
                shifted = pmod(
                    symbol - shift if self.inverse else symbol + shift, bases[position]
                ).cast("int")
                return when((position + round_idx) % 2 == 0, shifted).otherwise(symbol)

            round_input = concat_ws(
                "/", key, array_join(bases, ","), round_idx, source_half
            )
            return let(
                when(
                    size(bases) > _LONG_LIST_THRESHOLD, sha2(round_input, 256)
                ).otherwise(round_input),
                lambda seed: transform(
                    state, lambda symbol, position: shift_symbol(symbol, position, seed)
                ),
            )

        rounds = lit(round_order[::-1] if self.inverse else round_order)
        initial_state = symbols.cast("array<int>")
        return let(
            radices,
            lambda bases: aggregate(
                rounds, initial_state, lambda state, n: apply_round(state, n, bases)
            ),
        )

    def characters(self, text: Column, char_class: str = ALPHANUMERIC) -> Column:
        """Apply the cipher to the characters matching ``char_class``, each within its own alphabet.

        Case and non-matching characters are preserved and do not affect the permutation.
        """
        pattern = f"[{char_class}]"

        def permute_matches(matches: Column, alphabets: Column) -> Column:
            indices = zip_with(
                matches,
                alphabets,
                lambda char, alphabet: F.position(lower(char), alphabet) - 1,
            )
            permuted = self.symbols(
                indices, transform(alphabets, lambda alphabet: length(alphabet))
            )
            replacements = zip_with(
                permuted,
                alphabets,
                lambda idx, alphabet: substring(alphabet, idx + 1, 1),
            )
            return substitute(
                text, pattern, zip_with(replacements, matches, restore_case)
            )

        def restore_case(replacement: Column, original: Column) -> Column:
            return when(original == lower(original), replacement).otherwise(
                upper(replacement)
            )

        def find_alphabet(char: Column) -> Column:
            return F.filter(
                lit(list(ALPHABETS)), lambda alphabet: alphabet.contains(lower(char))
            )[0]

        return let(
            regexp_extract_all(text, lit(pattern), 0),
            lambda matches: let(
                transform(matches, find_alphabet),
                lambda alphabets: permute_matches(matches, alphabets),
            ),
        )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def substitute(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace successive matches of ``pattern`` with the corresponding elements of ``replacements``."""
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(parts, "")
