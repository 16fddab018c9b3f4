"""Phonetic codes as column expressions, so that similar-sounding names share a bucket.

Spark has Soundex but not Double Metaphone (Philips, "The Double Metaphone Search Algorithm", 2000). Its spelling
rules are defined here as a table of patterns and combined into one regular expression, which ``regexp_replace``
applies from left to right. Encoding therefore needs no Python worker and also works inside array lambdas.
"""

from __future__ import annotations

import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    translate,
    upper,
    when,
)

from linkframe.functions.text import clean_name, strip_marks

CODE_LENGTH = 4

# Java requires a bounded lookbehind; this bound exceeds the length of any string.
_ANY_CHARS = ".{0,2000000000}"
_GERMANIC = f"(?<=^(?:VAN |VON |SCH){_ANY_CHARS})"
_SLAVIC = f"(?:(?<=(?:W|K|CZ){_ANY_CHARS})|(?=.*(?:W|K|CZ)))"
_VOWEL = "[AEIOUY]"

# Lookbehinds for name prefixes that are checked even at silent letters.
_AFTER_PREFIX = {prefix: f"(?<=^{prefix}{_ANY_CHARS})" for prefix in ("SAN ", "SCH")}

# Up to this length, rescanning for each rule that depends on the whole name has negligible cost.
_SHORT_NAME_LENGTH = 64

# Double Metaphone rules by first letter: (pattern with context, primary phoneme, alternate phoneme). The first
# matching rule applies and consumes its letters. A character that matches no rule is silent.
_PHONETIC_RULES = {
    _VOWEL: [("^.", "A", "A")],
    "B": [("BB?", "P", "P")],
    "C": [
        (f"CH(?=IA)|(?<=(?!{_VOWEL}).A)CH(?![IE])|(?<=[BM]A)CH(?=ER)", "K", "K"),
        ("^C(?=AESAR)", "S", "S"),
        ("(?!^)CH(?=AE)", "K", "X"),
        ("^CH(?=ARAC|ARIS|OR(?!E)|YM|EM)", "K", "K"),
        (f"CH{_GERMANIC}|(?<=OR)CH(?=ES|ID)|(?<=AR)CH(?=IT)|CH(?=[TS])", "K", "K"),
        (rf"(?:^|(?<=[AOUE]))CH(?=[LRNMBHFVW ]|\z)|CH(?<=^MC{_ANY_CHARS})", "K", "K"),
        ("^CH", "X", "X"),
        ("CH", "X", "K"),
        ("(?<!WI)CZ", "S", "X"),
        ("CCI(?=A)", "X", "X"),
        ("(?<=^A)CC(?!HU)[IEH]|(?<=U)CCE(?=[ES])", "KS", "KS"),
        ("(?<!^M)CC(?!HU)[IEH]", "X", "X"),
        ("CI(?=[OEA])", "S", "X"),
        ("C[IEY]", "S", "S"),
        ("C(?:[KGQ]| [CQG]|C(?![EI]))?", "K", "K"),
    ],
    "Ç": [("Ç", "S", "S")],
    "D": [("DG[IEY]", "J", "J"), ("DG", "TK", "TK"), ("D[TD]?", "T", "T")],
    "F": [("FF?", "F", "F")],
    "G": [
        ("^G(?=N)", "", ""),
        ("^GH(?=I)", "J", "J"),
        (f"(?<!{_VOWEL})GH", "K", "K"),
        ("(?<=[BHD].|[BHD]..|[BH]...|I)GH", "", ""),
        ("(?<=[CGLRT].U)GH", "F", "F"),
        ("GH", "K", "K"),
        (f"(?<=^{_VOWEL})GN(?!{_SLAVIC})", "KN", "N"),
        (f"GN(?!EY|{_SLAVIC})", "N", "KN"),
        ("GN", "KN", "KN"),
        (f"GL(?=I)(?!{_SLAVIC})", "KL", "L"),
        ("^G(?=Y|E[SPBLYIR]|I[BLNE])", "K", "J"),
        (
            f"(?:(?<![EI])G(?=ER)|(?<![EIRO])G(?=Y))(?<!^(?=[DRM]ANGER){_ANY_CHARS})",
            "K",
            "J",
        ),
        (f"(?:G[EIY]|(?<=[AO])GGI){_GERMANIC}|G(?=ET)", "K", "K"),
        ("G(?=IER)", "J", "J"),
        ("G[EIY]|(?<=[AO])GGI", "J", "K"),
        ("GG?", "K", "K"),
    ],
    "H": [(f"(?:^|(?<={_VOWEL}))H{_VOWEL}", "H", "H")],
    "J": [
        (rf"^J(?=OSE(?: |\z))|J{_AFTER_PREFIX['SAN ']}", "H", "H"),
        ("J(?=OSE)", "J", "H"),
        ("^JJ?", "J", "A"),
        (f"(?<={_VOWEL})J(?=[AO])(?!{_SLAVIC})", "J", "H"),
        (r"J\z", "J", " "),
        ("(?<![SKL])J(?![LTKSNMBZ])J?", "J", "J"),
        ("JJ", "", ""),
    ],
    "K": [("^K(?=N)", "", ""), ("KK?", "K", "K")],
    "L": [
        (r"(?<=I)LL(?=[OA]\z)|(?<=A)LL(?=E(?:.*[AO]S?)?\z)", "L", ""),
        ("LL?", "L", "L"),
    ],
    "M": [(r"(?<=U)MB(?=ER|\z)|MM?", "M", "M")],
    "N": [("NN?", "N", "N")],
    "Ñ": [("Ñ", "N", "N")],
    "P": [("^P(?=[NS])", "", ""), ("PH", "F", "F"), ("P[PB]?", "P", "P")],
    "Q": [("QQ?", "K", "K")],
    "R": [(rf"(?<=IE)(?<!M[EA]IE)R\z(?!{_SLAVIC})", "", "R"), ("RR?", "R", "R")],
    "S": [
        ("(?<=[IY])S(?=L)", "", ""),
        ("^S(?=UGAR)", "X", "S"),
        ("SH(?=EIM|OEK|OLM|OLZ)", "S", "S"),
        ("SH", "X", "X"),
        (f"SI[OA](?!{_SLAVIC})|^S(?=[MNLW])|SZ", "S", "X"),
        ("SCH(?=E[RN])", "X", "SK"),
        ("SCH(?=OO|UY|E[DM])", "SK", "SK"),
        (f"^SCH(?!{_VOWEL}|W)", "X", "S"),
        ("SCH", "X", "X"),
        ("SC[IEY]", "S", "S"),
        ("SC[A-ZÇÑ]?", "SK", "SK"),
        (r"(?<=[AO]I)S\z", "", "S"),
        ("SS?", "S", "S"),
    ],
    "T": [
        ("TI(?=ON|A)|TCH", "X", "X"),
        (f"TH(?=[OA]M|{_GERMANIC})|TT(?=H){_GERMANIC}", "T", "T"),
        ("TH|TT(?=H)", "0", "T"),
        ("T[TD]?", "T", "T"),
    ],
    "V": [("VV?", "F", "F")],
    "W": [
        ("^W(?=R)", "", ""),
        ("WR", "R", "R"),
        (f"^W{_VOWEL}", "A", "F"),
        ("^W(?=H)", "A", "A"),
        (rf"(?<={_VOWEL})W\z|(?<=[EO])W(?=SK[IY])|W{_AFTER_PREFIX['SCH']}", "", "F"),
        ("WI[CT]Z", "TS", "FX"),
    ],
    "X": [("^X", "S", "S"), (r"(?<=[AO]U)X\z", "", ""), ("X[CX]?", "KS", "KS")],
    "Z": [
        ("ZH", "J", "J"),
        (f"ZZ(?=[OIA])|(?!^)(?<!T)ZZ?+{_SLAVIC}", "S", "TS"),
        ("ZZ?", "S", "S"),
    ],
}

# During rewriting, phonemes are represented by the markers "a" to "|", which no rule matches.
_PHONEMES = string.ascii_uppercase + "0 "
_PHONEME_MARKERS = string.ascii_lowercase + "{|"

# Matched first for performance; the order does not affect the result.
_MOST_COMMON_PHONEMES = "NRLTKMPSF"


def double_metaphone(name: Column, alternate: bool = False) -> Column:
    """Return the primary or alternate Double Metaphone code, or an empty string if the name has no phonemes."""
    pronounced, silent, template = _build_rewrite_patterns(alternate)
    cleaned = clean_name(name)
    pattern = f"(?s)(?:{pronounced}|{silent}){_VOWEL}*+"
    # For long names, insert a "z" sentinel a few letters after the last phoneme needed, to skip the rest in one match.
    prefix = f"(?:(?:(?!{pronounced})(?:{silent}){_VOWEL}*+)*+(?>{pronounced}){_VOWEL}*+){{{CODE_LENGTH}}}"
    terminated = regexp_replace(
        cleaned,
        _specialize_pattern(f"(?s)^{prefix}.{{8,9}}?(?!(?<=C)Z)(?=...)", cleaned),
        "$0z",
    )
    marked = when(
        length(name) <= _SHORT_NAME_LENGTH, regexp_replace(cleaned, pattern, template)
    )
    marked = marked.otherwise(
        regexp_replace(terminated, _specialize_pattern(pattern, cleaned), template)
    )
    markers = regexp_replace(marked, "[a-|]*[^a-|]*(.?)", "$1")
    # The space emitted for a final J counts toward the code length and is then removed.
    return translate(
        substring(markers, 1, CODE_LENGTH), _PHONEME_MARKERS, _PHONEMES.rstrip()
    )


def soundex(name: Column) -> Column:
    """Return the American Soundex code of the name's Latin letters, accents removed; empty if there are none."""
    return F.soundex(regexp_replace(upper(strip_marks(name)), "[^A-Z]+", ""))


def _specialize_pattern(pattern: str, name: Column) -> Column:
    """Specialize the pattern for a name by evaluating its prefix lookbehinds in advance."""
    specialized = lit(pattern)
    for prefix, lookbehind in _AFTER_PREFIX.items():
        specialized = replace(
            specialized,
            lit(lookbehind),
            when(name.startswith(prefix), "").otherwise("(?!)"),
        )
    return specialized


@cache
def _build_rewrite_patterns(alternate: bool) -> tuple[str, str, str]:
    """Build the patterns for pronounced and silent letters, and the replacement that appends phoneme markers.

    A regex replacement cannot depend on which alternative matched, so the pattern has one capture group per phoneme
    and the replacement lists every group followed by its phoneme's marker. Only the matching group is non-empty,
    so the relevant markers are those that directly follow matched text.
    """
    rules = {
        letter: [
            (pattern, secondary if alternate else primary)
            for pattern, primary, secondary in letter_rules
        ]
        for letter, letter_rules in _PHONETIC_RULES.items()
    }
    rule_phonemes = (
        phoneme
        for letter_rules in rules.values()
        for _, phoneme in letter_rules
        if phoneme
    )
    phonemes = dict.fromkeys([*_MOST_COMMON_PHONEMES, *rule_phonemes])
    pronounced = "|".join(
        f"({_build_phoneme_pattern(phoneme, rules)})" for phoneme in phonemes
    )
    to_marker = str.maketrans(_PHONEMES, _PHONEME_MARKERS)
    template = "".join(
        f"${group}{marker}"
        for group, phoneme in enumerate(phonemes, 1)
        for marker in phoneme.translate(to_marker)
    )
    return pronounced, f"{_build_phoneme_pattern('', rules)}|z.*+|.", template


def _build_phoneme_pattern(
    phoneme: str, rules: dict[str, list[tuple[str, str]]]
) -> str:
    """Build a pattern that matches wherever the first applicable rule produces the given phoneme."""
    branches = {}
    for letter, letter_rules in rules.items():
        branch = ""
        for pattern, rule_phoneme in reversed(letter_rules):
            if rule_phoneme == phoneme:
                branch = f"{pattern}|{branch}" if branch else pattern
            elif branch:
                branch = f"(?!{pattern})(?:{branch})"
        if branch:
            branches[letter] = f"(?={letter})(?:{branch})"
    return f"(?=[{''.join(branches)}])(?:{'|'.join(branches.values())})"
