"""Tests for standardizer output shapes, inlined and joined dictionaries, and custom functions."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, lit, pandas_udf, size

from linkframe import Rule
from linkframe.operators import dictionary
from linkframe.operators.standardize import standardize
from tests.support.made_up import ADDRESS_TERMS, GIVEN_NAMES


@pytest.fixture
def results(table):
    def run_standardizer(values, data_type, *standardizer):
        df = table(list(enumerate(values)), f"pk bigint, `odd.name` {data_type}")
        return [
            row.std_0
            for row in sorted(
                standardize(df, [Rule(0, "odd.name", *standardizer)]).collect()
            )
        ]

    return run_standardizer


@pytest.fixture(params=["inlined", "joined"])
def any_dictionary_size(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(dictionary, "MAX_INLINE_ENTRIES", 2)


@pytest.mark.usefixtures("any_dictionary_size")
def test_given_name_lookup_is_not_transitive(table, results):
    names_df = table(GIVEN_NAMES, "variant_name string, canonical_name string")
    values = [
        ["bob ", "Robert", None, ""],
        ["Al"],
        ["Albert", "joss"],
        ["Kim", "Lee"],
        [],
        None,
    ]
    assert results(values, "array<string>", "given_name", names_df) == [
        ["ROBERT"],
        ["ALBERT", "ALFRED"],
        ["ADALBERT", "JOSÉ"],
        ["KIM", "LEE"],
        [],
        [],
    ]


@pytest.mark.usefixtures("any_dictionary_size")
def test_addresses_are_abbreviated_per_token(table, results):
    terms_df = table(ADDRESS_TERMS, "long_form string, short_form string")
    values = [
        "12 North Main Street",
        "12 n.\nmain,  saint",
        "Northern Lane St",
        " - ",
        None,
    ]
    assert results(values, "string", "address", terms_df) == [
        "12 N MAIN ST",
        "12 N MAIN ST",
        "NORTHERN LANE S",
        None,
        None,
    ]
    array_results = results(
        [values, ["a;b"], [], None], "array<string>", "address", terms_df
    )
    assert array_results == [["12 N MAIN ST", "NORTHERN LANE S"], ["A B"], [], []]


@pytest.mark.parametrize(
    ("standardizer", "cell", "expected", "for_blanks"),
    [
        (["phonetic"], "Schmidt", "XMT", None),
        (["phonetic", "soundex"], "Schmidt", "S530", None),
        (["phonetic", "double_metaphone_both"], "Schmidt", ["SMT", "XMT"], []),
        (["identifier"], "ab-1", "AB1", None),
        (["email"], " A@B.example", "a@b.example", None),
        (["given_name"], " bob", ["BOB"], []),
        (["address"], "1 North St.", "1 NORTH ST", None),
    ],
)
def test_standardizes_scalar_strings_and_maps_blanks_to_null_or_empty(
    results, standardizer, cell, expected, for_blanks
):
    assert results([cell, " ", None], "string", *standardizer) == [
        expected,
        for_blanks,
        for_blanks,
    ]


def test_custom_standardizer_receives_whole_array_and_argument(results):
    def size_or_default(column, default):
        return coalesce(size(column), lit(default))

    assert results([["a", None], None], "array<string>", size_or_default, -1) == [2, -1]


def test_custom_standardizer_can_be_a_pandas_udf(results):
    @pandas_udf("string")
    def reverse_strings(texts: pd.Series) -> pd.Series:
        return texts.str[::-1]

    assert results(["abc", None], "string", reverse_strings) == ["cba", None]
