"""Spark SQL expressions for detecting randomly generated strings.

A battery of three statistical tests can reject the hypothesis that a string is random. Short strings, including source
code identifiers, pass any such test, so strings are also scored against a model of human-written text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from needmap.functions.nested import let, record
from needmap.operators.frames import nested_literal

# Order matters: a string's encoding is the first alphabet that contains all of its characters.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": ascii_lowercase + digits,
    "upper base36": digits + ascii_uppercase,
    "base62": ascii_lowercase + digits + ascii_uppercase,
    "base64": ascii_lowercase + "+/" + digits + ascii_uppercase,
    "base64url": ascii_lowercase + "-_" + digits + ascii_uppercase,
}
# Ordinary words contain no digits, and camelCase identifiers rarely have consecutive capitals.
NON_WORD_PATTERN = "[0-9]|[a-z][A-Z]{2,}+[a-z]"
MIN_BITS = 64

# Symbol classes in human-written identifiers and paths, and their approximate transition probabilities in percent.
SYMBOL_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    digits,
    "+/-_",
)
TRANSITION_WEIGHTS = (
    (10, 70, 2, 9, 4, 5),
    (42, 32, 3, 10, 5, 8),
    (4, 50, 6, 32, 4, 4),
    (50, 17, 12, 12, 5, 4),
    (3, 7, 4, 13, 58, 15),
    (13, 42, 5, 20, 18, 2),
)
# English letter frequencies (a to z) per thousand, smoothed by adding six so no letter is too unlikely in an identifier.
LETTER_WEIGHTS = (
    88,
    21,
    34,
    49,
    133,
    28,
    26,
    67,
    76,
    8,
    14,
    46,
    30,
    73,
    81,
    25,
    7,
    66,
    69,
    97,
    34,
    16,
    30,
    8,
    26,
    7,
)


def detect_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of a token's encoding, or null for words and tokens under ``MIN_BITS`` bits."""
    detected = F.when(~token.rlike(NON_WORD_PATTERN), None)
    for name, alphabet in ENCODINGS.items():
        is_long_enough = F.length(token) >= math.ceil(
            MIN_BITS / math.log2(len(alphabet))
        )
        encoding = F.when(
            is_long_enough, record(name=F.lit(name), alphabet=F.lit(alphabet))
        )
        detected = detected.when(
            token.rlike(rf"\A[{re.escape(alphabet)}]+\z"), encoding
        )
    return detected


def run_test_battery(token: Column, alphabet: Column) -> Column:
    """Return the ``uniformity``, ``runs`` and ``serial`` p-values, and their Simes combination ``p``.

    The null hypothesis is that the symbols were drawn independently and uniformly from the alphabet.
    """
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")
    centred = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - (k + 1) / 2
    )

    counts = F.transform(
        F.split(alphabet, ""), lambda symbol: n - F.length(F.replace(token, symbol))
    )
    chi_squared = total(counts, lambda count: count * count) * k / n - n
    # The Wilson-Hilferty cube root transformation makes a chi-squared variable approximately normal.
    variance = 2 / (9 * (k - 1))
    uniformity = _normal_upper_tail(
        (F.cbrt(chi_squared / (k - 1)) - 1 + variance) / F.sqrt(variance)
    )

    def compute_p_values(lag_products: Column) -> Column:
        # A run above or below the alphabet's midpoint ends where the product of adjacent values is negative.
        runs_z = total(lag_products, F.signum) / F.sqrt(n - 1)
        serial_z = total(lag_products) * 12 / (k * k - 1) / F.sqrt(n - 1)
        return F.array(
            uniformity,
            2 * _normal_upper_tail(F.abs(runs_z)),
            2 * _normal_upper_tail(F.abs(serial_z)),
        )

    def combine_p_values(p_values: Column) -> Column:
        simes = F.array_min(
            F.transform(F.sort_array(p_values), lambda p, i: p * 3 / (i + 1))
        )
        return record(
            uniformity=p_values[0], runs=p_values[1], serial=p_values[2], p=simes
        )

    lag_products = let(
        centred,
        lambda values: F.transform(
            values, lambda value, i: value * F.get(values, i + 1)
        ),
    )
    return F.when(
        alphabet.isNotNull(),
        let(let(F.array_compact(lag_products), compute_p_values), combine_p_values),
    )


def evidence(token: Column, alphabet: Column) -> Column:
    """Return the log-likelihood ratio, in bits, of a token being random over the alphabet versus human-written.

    Human-written text is modelled as a Markov chain over ``SYMBOL_CLASSES``, with all-caps tokens lowercased first. A
    token generated by that chain scores b bits or more with probability at most 2 ** -b.
    """
    symbols = "".join(SYMBOL_CLASSES)
    costs = nested_literal(writing_costs(), "array<array<double>>")
    normalised = F.when(token.rlike("[a-z]"), token).otherwise(F.lower(token))
    codes = F.transform(
        F.split(normalised, ""), lambda symbol: F.instr(F.lit(symbols), symbol) - 1
    )
    class_ids = nested_literal(
        [
            class_id
            for class_id, symbol_class in enumerate(SYMBOL_CLASSES)
            for _ in symbol_class
        ],
        "array<int>",
    )

    def accumulate_cost(acc: Column, code: Column) -> Column:
        return record(kind=class_ids[code], bits=acc["bits"] + costs[acc["kind"]][code])

    cost = F.aggregate(
        codes,
        record(kind=F.lit(len(SYMBOL_CLASSES) - 1), bits=F.lit(0.0)),
        accumulate_cost,
    )["bits"]
    return F.when(
        alphabet.isNotNull(), cost - F.length(token) * F.log2(F.length(alphabet))
    )


@cache
def writing_costs() -> list[list[float]]:
    """Return each symbol's cost in bits given the previous symbol class. Tokens start in the separator class."""
    weights = dict.fromkeys("".join(SYMBOL_CLASSES), 1) | dict(
        zip(ascii_lowercase + ascii_uppercase, LETTER_WEIGHTS * 2)
    )
    emission_probs = [
        [
            weights[symbol] / sum(map(weights.get, symbol_class))
            for symbol in symbol_class
        ]
        for symbol_class in SYMBOL_CLASSES
    ]
    return [
        [
            -math.log2(percent / 100 * prob)
            for percent, symbol_probs in zip(transitions, emission_probs)
            for prob in symbol_probs
        ]
        for transitions in TRANSITION_WEIGHTS
    ]


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + term(value))


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.3% for any ``z`` (Borjesson and Sundberg, 1979)."""

    def approximate_tail(value: Column) -> Column:
        tail_prob = F.exp(-value * value / 2) / math.sqrt(2 * math.pi)
        tail_prob = F.least(
            tail_prob / (0.661 * F.abs(value) + 0.339 * F.sqrt(value * value + 5.51)),
            F.lit(0.5),
        )
        return F.when(value < 0, 1 - tail_prob).otherwise(tail_prob)

    return let(z, approximate_tail)
