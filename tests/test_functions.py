"""Tests for the text, phonetic and value-set column expressions."""

from __future__ import annotations

import random
import time
import unicodedata

import pytest
from pyspark.sql.functions import col

from linkframe.functions import text
from linkframe.functions.phonetic import double_metaphone, soundex
from linkframe.functions.values import to_value_set
from tests.support import model
from tests.support.made_up import EDGE_CASE_TEXTS

# Letter sequences that Double Metaphone special-cases, used to generate synthetic names.
SPELLINGS = ["VAN ", "VON ", "SAN "] + """
    CH SCH JOSE MC CC CZ WICZ WITZ CIA CHIA ACH BACHER CAESAR CHAE HARAC HOR CHORE ORCHES ARCHIT UCCEE DG GH UGH GN EY
    GLI GER DANGER RGY AGGI IER GET LL ILLO ALLE AS UMB ER PH MEIER ISL SUGAR SH HEIM SIO SC OO AIS TION TCH TH TTH OM
    WR WH EWSKI EAUX ZH ZZ JJ KN PS
""".split()


@pytest.fixture
def apply(table):
    def evaluate(column_fn, texts):
        return [
            row[0]
            for row in table([(t,) for t in texts], "text string")
            .select(column_fn(col("text")))
            .collect()
        ]

    return evaluate


def test_similar_sounding_surnames_share_phonetic_code(apply):
    names = [
        "Smith",
        "Smyth",
        " smithe\t",
        "Knight",
        "Nite",
        "Phillips",
        "Filips",
        "Çelik",
        "Иванов",
        "",
        None,
    ]
    assert apply(double_metaphone, names) == [
        "SM0",
        "SM0",
        "SM0",
        "NT",
        "NT",
        "FLPS",
        "FLPS",
        "SLK",
        "",
        "",
        None,
    ]


@pytest.mark.parametrize("alternate", [False, True])
def test_double_metaphone_matches_commons_codec(spark, apply, alternate):
    rng = random.Random(1)
    fragments = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZAEIOUCGHS ÇÑÉ'.0{|$\n", *SPELLINGS]
    names = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(6_000)]
    names += ["A" * 5_000 + "THW", "ZA" + "CHA" * 1_000 + "K"]
    names += [
        name + "LANO" * 16 + suffix for name in names[:300] for suffix in ("", "W")
    ]
    names += [
        prefix + "A" * 70 + name
        for name in ("J", "WJ", "CHAGETH")
        for prefix in ("", "SAN ", "SCH", "VAN ")
    ]
    names += ["AGNAB" + "A" * gap + "CZ" + "A" * 70 for gap in range(3)]
    names += ["AGN" + "BR" * n + "CZ" + "A" * 70 for n in range(9)]
    encode = model.get_metaphone_encoder(spark)
    codes = apply(lambda name: double_metaphone(name, alternate), names)
    assert [
        (name, code)
        for name, code in zip(names, codes)
        if code != encode(name, alternate)
    ] == []


def test_double_metaphone_runs_in_linear_time(apply):
    start_time = time.monotonic()
    assert apply(
        double_metaphone, ["CHAZ" * 100_000, "AW" * 200_000, "SCH" + "AW" * 200_000]
    ) == ["XSXS", "A", "X"]
    assert time.monotonic() - start_time < 60


def test_soundex(apply):
    names = ["Ashcraft", "Pfister", "Élan", "Tymczak", "o'hara", "Иванов"]
    assert apply(soundex, names) == ["A261", "P236", "E450", "T522", "O600", ""]


def test_strip_marks_matches_unicode_normalization(apply):
    unicode_3_2_chars = (
        char
        for char in map(chr, range(0x30000))
        if unicodedata.ucd_3_2_0.category(char) not in ("Cn", "Cs")
    )
    decomposable = "".join(
        char for char in unicode_3_2_chars if unicodedata.normalize("NFD", char) != char
    )
    texts = [
        decomposable[start : start + 50] for start in range(0, len(decomposable), 50)
    ]
    texts += [*filter(None, EDGE_CASE_TEXTS), "Øresund Łódź 한국 Café"]
    decomposed = (unicodedata.normalize("NFD", t) for t in texts)
    assert apply(text.strip_marks, texts) == [
        "".join(char for char in t if unicodedata.category(char)[0] != "M")
        for t in decomposed
    ]


def test_identifier_keeps_leading_zeros_and_blanks_all_zero_values(apply):
    results = apply(
        text.identifier, ["ab-1001", "AB 1001", "007", "000-00", "n/a", "é٣", "0\n"]
    )
    assert (
        results
        == ["AB1001", "AB1001", "007", "", "NA", "", ""]
        == apply(text.identifier, results)
    )


def test_ngrams_count_code_points(apply):
    ngrams = apply(lambda t: text.ngrams(t, 3), ["ABABA", "AB", "𝒜𝒷c\nd", None])
    assert ngrams == [["ABA", "BAB"], ["AB"], ["𝒜𝒷c", "𝒷c\n", "c\nd"], None]


def test_phone_number_keeps_last_ten_digits(apply):
    phones = ["+99 (0)123 456 789", "5551234567", "123456789", "49 0000000000", None]
    assert apply(text.phone_number, phones) == [123456789, 5551234567, None, None, None]


@pytest.mark.parametrize(
    ("cell", "other", "equal"),
    [
        ("X'00FF'", "X'00FF'", True),
        ("X'FE'", "X'FF'", False),
        ("0.0D", "-0.0D", True),
        ("0.0F", "-0.0F", True),
        ("'Émilienne'", "'Évalienne'", False),
        (
            "named_struct('a', 'x', 'b', string(NULL))",
            "named_struct('a', 'x', 'b', string(NULL))",
            True,
        ),
        (
            "named_struct('a', 'x', 'b', string(NULL))",
            "named_struct('a', string(NULL), 'b', 'x')",
            False,
        ),
        (
            "named_struct('a', timestamp_micros(1))",
            "named_struct('a', timestamp_micros(2))",
            False,
        ),
        # Both instants have the same local time in Los Angeles, where daylight saving time ends that night.
        ("TIMESTAMP '2023-11-05 08:30:00Z'", "TIMESTAMP '2023-11-05 09:30:00Z'", False),
        ("array(array(1, 2))", "array(array(1), array(2))", False),
        ("map('a', 1, 'b', NULL)", "map('a', 1)", True),
        ("array('A', NULL, 'A')", "'A'", True),
        ("array(string(NULL))", "string(NULL)", True),
        ("''", "string(NULL)", False),
    ],
)
def test_value_sets_are_equal_only_for_equivalent_inputs(spark, cell, other, equal):
    df = spark.sql(f"SELECT {cell} AS cell, {other} AS other")
    values, other_values = df.select(
        *(to_value_set(col(f.name), f.dataType) for f in df.schema)
    ).first()
    assert (values == other_values) == equal
