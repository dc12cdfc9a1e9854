"""Tests for name key normalization, title casing and numeric parsing."""

import sys
import unicodedata

import pytest

from needmap.functions import text
from needmap.session import create_local_df


def apply(spark, function, values):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), "value string")
        .select(function("value"))
        .collect()
    ]


def test_trim_strips_only_leading_and_trailing_unicode_whitespace(spark):
    values = ["\t a  b\u00a0\u3000", "x", " \n", "", None, "a\nb\r\n", "\u200bz"]
    assert apply(spark, text.trimmed, values) == [
        "a  b",
        "x",
        "",
        "",
        None,
        "a\nb",
        "\u200bz",
    ]
    assert apply(spark, text.is_blank, values) == [
        False,
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_name_key_equality_matches_casefold_equality(spark):
    letters = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) in ("Lu", "Ll", "Lt")
    ]
    names = [
        *letters,
        "Paß",
        " PASS\u00a0",
        "ΟΔΟΣ",
        "οδοσ",
        "a-b",
        "a b",
        "e\u0301",
        "ss",
        "ff",
    ]
    pairs = set(
        zip(
            apply(spark, text.name_key, names),
            (name.strip().casefold() for name in names),
        )
    )
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({casefolded for _, casefolded in pairs})
    )


def test_title_case_capitalizes_after_any_non_letter(spark):
    names = [
        "D'ARO-BELU",
        "st. ÎLE o'neil",
        "ØVRE  x_y",
        "3RD ward",
        "a.b.c",
        "ΟΔΟΣ ΟΣ",
        "",
        "-",
    ]
    assert apply(spark, text.title_case, names) == [name.title() for name in names]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.plain_decimal,
            {" 12.50\u00a0": 12.5, "+3": 3.0, "-0.5": -0.5, "007": 7.0},
        ),
        (
            text.plain_decimal,
            dict.fromkeys(
                ["12,5", "7d", "NaN", "1e3", ".5", "5.", "-", "", "1 2", "١٢", None]
            ),
        ),
        (text.whole_part, {"2025.9": 2025, "-3.2": -3, "99999999999": None, "x": None}),
        (
            text.digits_as_int,
            {
                "2024": 2024,
                "+1": None,
                "20.0": None,
                "2024\n": None,
                "99999999999": None,
            },
        ),
    ],
)
def test_only_plain_numbers_are_parsed(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


def test_round_decimal_rounds_half_to_even_on_exact_decimal_value(spark):
    cases = {
        "22.099999999999998": 22.1,
        "0.00005": 0.0,
        "0.00015": 0.0002,
        "0.000050000000000000001": 0.0001,
    }
    cases["1" + "0" * 20] = 1e20
    assert apply(spark, lambda value: text.round_decimal(value, 4), cases) == list(
        cases.values()
    )
