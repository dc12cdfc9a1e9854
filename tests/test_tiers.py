"""Tests for natural breaks, quantiles and tier assignment."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from needmap.errors import FitError, SpecificationError
from needmap.kernels import breaks
from needmap.operators import tiers
from needmap.operators.histograms import exact_quantiles
from needmap.operators.tiers import (
    POLICY_TIERS,
    QUARTILES,
    NaturalBreaks,
    Tiering,
    fit_tiering,
)
from needmap.session import create_local_df
from needmap.specs import FOUR_TIERS
from tests import brute_force
from tests.support import assert_same_rows

RNG = np.random.default_rng(11)
SAMPLES = {
    "uniform": RNG.random(6000),
    "skewed": RNG.beta(2, 9, 6000),
    "a third tied": np.where(RNG.random(6000) < 1 / 3, 0.4, RNG.random(6000)),
    "crowded beside an outlier": np.append(RNG.random(3000) * 1e-3, 1.0),
    "beyond the unit range": RNG.standard_t(3, 4000) * 1e4,
}


def scores(spark, values):
    return create_local_df(spark, zip(values), "score double")


def run_search_locally(values, classes):
    """Run the natural breaks search on histograms built with NumPy, starting from two bins."""
    values, search_ranges = np.array(values, float), [[min(values)], [max(values)], [2]]
    while search_ranges:
        low, high, n_bins = map(np.array, search_ranges)
        range_idx = np.searchsorted(low, values, "right") - 1
        in_range = (range_idx >= 0) & (values <= high[range_idx])
        bin_position = np.where(
            in_range,
            (values - low[range_idx])
            / np.where(high > low, high - low, 1)[range_idx]
            * (n_bins[range_idx] - 0.5),
            -1,
        )
        keys = np.stack([range_idx, bin_position // 1], axis=1)
        binned_values = [
            (values[(keys == key).all(axis=1)], key[1] >= 0)
            for key in np.unique(keys, axis=0)
        ]
        bins = [
            [v.min(), v.max(), len(v), v.sum(), v.var(), searched]
            for v, searched in binned_values
        ]
        edges, search_ranges = breaks.natural_breaks_step(
            breaks.build_histogram(bins), classes
        )
    return edges and edges[1:-1]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 13), min_size=1, max_size=25), st.integers(2, 5))
def test_refinement_with_few_bins_matches_exhaustive_search_including_ties(
    values, classes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(breaks, "BINS_PER_PASS", 2)
        assert run_search_locally(values, classes) == brute_force.exhaustive_breaks(
            values, classes
        )


@pytest.mark.parametrize("seed", range(20))
def test_multi_pass_pruning_preserves_optimum(monkeypatch, seed):
    monkeypatch.setattr(breaks, "BINS_PER_PASS", 16)
    rng = np.random.default_rng(seed)
    values = rng.normal(rng.choice(rng.random(5) * 9, 600), rng.random()).round(3)
    assert run_search_locally(values, 4) == brute_force.natural_breaks(values)


@pytest.mark.parametrize("values", SAMPLES.values(), ids=SAMPLES)
def test_natural_breaks_and_quantiles_are_exact(spark, values):
    df = scores(spark, [*values, None, np.nan, np.inf])
    assert fit_tiering(df).edges == [
        values.min(),
        *brute_force.natural_breaks(values),
        values.max(),
    ]
    probabilities = [0, 0.2, 0.25, 0.5, 0.999, 1]
    assert exact_quantiles(df, {"x": F.col("score")}, probabilities)[
        "x"
    ] == pytest.approx(np.quantile(values, probabilities))


def test_slack_bounds_approximation_error(spark):
    values = SAMPLES["beyond the unit range"]

    def sum_squared_error(edges):
        classes = np.searchsorted(edges, values)
        return sum(
            values[classes == class_idx].var() * np.sum(classes == class_idx)
            for class_idx in range(4)
        )

    approx_tiering = fit_tiering(
        scores(spark, values), method=NaturalBreaks(slack=0.01)
    )
    assert sum_squared_error(approx_tiering.breaks) <= 1.01 * sum_squared_error(
        brute_force.natural_breaks(values)
    )


def test_breaks_are_fitted_per_group_regardless_of_size(spark):
    groups = {
        0: SAMPLES["skewed"].tolist(),
        1: [0.1, 0.2, 0.2, 0.3],
        2: [0.0, 0.1, 0.5, 9.0],
        3: [],
    }
    groups |= {office: RNG.random(30).tolist() for office in range(4, 40)}
    rows, expected = [], []
    for office, values in groups.items():
        edges = brute_force.natural_breaks(values)
        for value in [*values, None]:
            rows.append((office, value))
            expected.append(
                (
                    office,
                    value,
                    dict(enumerate(FOUR_TIERS)).get(
                        brute_force.tier_number(value, edges)
                    ),
                )
            )
    df = create_local_df(spark, rows, "office int, score double")
    fitted_df = df.join(
        tiers.fit_group_edges(df, "score", ["office"]), "office", "left"
    )
    assert_same_rows(
        fitted_df.withColumn(
            "edges", tiers.tier_by_edges(F.col("score"), F.col("edges"))
        ),
        expected,
    )


def test_score_equal_to_break_is_assigned_lower_tier(spark):
    score = F.col("score")
    df = scores(spark, [-1.0, 0.25, 0.26, 0.6, 0.75, 2.0, None])
    labels, flags = zip(
        *df.select(
            POLICY_TIERS.label(score), POLICY_TIERS.is_borderline(score)
        ).collect()
    )
    assert labels == ("Low", "Low", "Medium", "High", "High", "Critical", None)
    assert flags == (False, True, True, False, True, False, False)


def test_tiering_raises_on_degenerate_data_or_unsorted_breaks(spark):
    with pytest.raises(FitError, match="4 distinct scores"):
        fit_tiering(scores(spark, [0.1, 0.2, 0.2, 0.3, None]))
    with pytest.raises(FitError, match="distinct edges"):
        fit_tiering(scores(spark, [0.1, 0.1, 0.1, 0.2, 0.3, 0.4]), method=QUARTILES)
    with pytest.raises(SpecificationError):
        Tiering(FOUR_TIERS, (0.5, 0.25, 0.75))


@pytest.mark.parametrize("n", [2**20, 2**27, 2**34, 2**36])
def test_search_converges_to_precision_limit_at_any_size(n):
    """Use scores 0, 1, ... n - 1, so histograms have a closed form and the optimal breaks are the quartiles."""
    search_ranges, n_passes = [[0], [n - 1], [2048]], 0
    while search_ranges:
        range_edges = [
            np.linspace(low, high + 1, int(n_bins) + 1).round()
            for low, high, n_bins in zip(*search_ranges)
        ]
        bin_edges = np.unique(np.concatenate([[0, n], *range_edges]))
        low, counts = bin_edges[:-1], np.diff(bin_edges)
        searched = np.searchsorted(search_ranges[0], low, "right") > np.searchsorted(
            search_ranges[1], low, "left"
        )
        bins = breaks.Histogram(
            low,
            low + counts - 1,
            counts,
            counts * (low + (counts - 1) / 2),
            (counts**2 - 1) / 12,
            searched,
        )
        (tier_edges, search_ranges), n_passes = (
            breaks.natural_breaks_step(bins, 4),
            n_passes + 1,
        )
        assert n_passes < 30
    assert tier_edges[1:-1] == pytest.approx(
        [n * quartile / 4 - 1 for quartile in (1, 2, 3)], abs=n // 10**7, rel=0
    )
    assert (counts[np.searchsorted(low, tier_edges[1:-1], "right") - 1] == 1).all()
