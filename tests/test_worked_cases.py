"""Test jobs and their reports against hand-computed results on small inputs."""

import math
from itertools import product

import pytest

from needmap.errors import ValidationError
from needmap.plans import (
    cleaning,
    indices,
    outlines,
    ranking,
    robustness,
    sensitivity,
)
from needmap.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    read_published_csv,
    make_square,
    write_inputs,
)


def wide(*rows, **columns):
    """Build wide records from (area, expenditure, participation) tuples; ``columns`` adds extra per-row values."""
    records = [
        dict(zip(["area", "expenditure_per_capita", "participation_rate"], row))
        for row in rows
    ]
    return [
        row | {name: values[i] for name, values in columns.items()}
        for i, row in enumerate(records)
    ]


@pytest.fixture(scope="module")
def ladder_dir(tmp_path_factory):
    """Write inputs for five areas scoring 0, 0.25, 0.5, 0.875 and 1, plus one area with a null score."""
    rows = [
        ("a", 9.0, 9.0),
        ("b", 7.0, 7.0),
        ("c", 5.0, 5.0),
        ("d", 2.0, 2.0),
        ("e", 1.0, 1.0),
        ("f", None, None),
    ]
    indicators = wide(
        *rows,
        population=[10.0, 10.0, None, 100.0, 50.0, 7.0],
        stunting_rate=[10.0, None, 5.0, 20.0, 40.0, 100.0],
    )
    hierarchy = [(area, 1, "Western") for area in "abde"]
    return write_inputs(
        tmp_path_factory.mktemp("ladder"),
        area_indicators=indicators,
        area_hierarchy=hierarchy,
    )


@pytest.fixture(scope="module")
def panel_dir(tmp_path_factory):
    """Write three years of school participation. A is lowest in 2021 and highest in 2023; C has no 2022 record."""
    rates = {
        2021: {"A": 50, "B": 70, "C": 90},
        2022: {"A": 80, "B": 60},
        2023: {"A": 100, "B": 60, "C": 70},
    }
    rows = [
        (area, year, str(rate))
        for year, area_rates in rates.items()
        for area, rate in area_rates.items()
    ]
    return write_inputs(
        tmp_path_factory.mktemp("panel"),
        indicator_rows=[
            (row_id, 2, "education", *row) for row_id, row in enumerate(rows)
        ],
        manifest_entries=[
            (1, 1, "education", "2020", "Old"),
            (2, 1, "education", "2023", "Survey"),
            (3, 2, "rain", "1"),
        ],
        area_list=[(code, name, False) for code, name in enumerate("ABC")],
        area_aliases=[],
        dataset_specs=[
            {
                "dataset": "education",
                "source_name": "Office",
                "value_column": "x",
                "required_columns": ["p", "q"],
            },
        ],
    )


def test_rankings_by_year_compares_only_consecutive_years(spark, panel_dir):
    assert_same_rows(
        ranking.rankings_by_year(spark, panel_dir).drop("n_dimensions"),
        [
            *[
                ("A", 2021, 1.0, 1, None),
                ("B", 2021, 0.5, 2, None),
                ("C", 2021, 0.0, 3, None),
            ],
            *[("A", 2022, 0.0, 2, 1), ("B", 2022, 1.0, 1, -1)],
            *[
                ("A", 2023, 0.0, 3, 1),
                ("B", 2023, 1.0, 1, 0),
                ("C", 2023, 0.75, 2, None),
            ],
        ],
    )


def test_earliest_vintage_is_scaled_and_ranked_independently(spark, panel_dir):
    expected = [
        ("A", 0.0, 1.0, 3, 1, -2),
        ("B", 1.0, 0.5, 1, 2, 1),
        ("C", 0.75, 0.0, 2, 3, 1),
    ]
    assert_same_rows(robustness.vintage_sensitivity(spark, panel_dir), expected)


def test_ranking_is_sensitive_to_missing_policy_when_top_area_is_incomplete(
    spark, tmp_path
):
    rows = wide(
        ("a", 10.0, 100.0), ("b", 8.0, 90.0), ("c", 6.0, 80.0), ("gap", 2.0, None)
    )
    policy_df = robustness.missing_policy_sensitivity(
        spark, write_inputs(tmp_path, area_indicators=rows)
    )
    assert_same_rows(
        policy_df.drop("coverage"),
        [
            ("a", 0.0, 4, 0.0, 3, -1),
            ("b", 0.375, 3, 0.5, 2, -1),
            ("c", 0.75, 2, 1.0, 1, -1),
            ("gap", 1.0, 1, *[None] * 3),
        ],
    )
    assert_same_rows(
        sensitivity.compute_policy_agreement(policy_df, 2).drop("subject"),
        [(1, 1, 1, 0.5, 1, "a", 3, 1.0)],
    )


def test_shortlist_changes_under_negative_weight_perturbations(spark, tmp_path):
    rows = [
        ("poor", 0.0, 7.0),
        ("unschooled", 8.0, 0.0),
        ("fine", 10.0, 10.0),
        ("fair", 9.0, 9.0),
    ]
    indicators = wide(
        *rows, poverty_rate=[10.0, 2.0, 0.0, 1.0], ipm=[0.0, 8.0, 10.0, 9.0]
    )
    result_df = robustness.shortlist_overlap(
        spark, write_inputs(tmp_path, area_indicators=indicators)
    )
    overlaps = {"-20%": 0, "-10%": 0, "+10%": 1, "+20%": 1, "pca": 1}
    assert_same_rows(
        result_df,
        [
            (variant, 4, 1, 1, 1, count, float(count))
            for variant, count in overlaps.items()
        ],
    )


def test_areas_without_neighbors_are_published_as_islands(spark, tmp_path, out_dir):
    squares = [
        (x, name, "EPSG:4326", [[make_square(x, 0, 1)]])
        for name, x in {"a": 0, "b": 1, "far": 5}.items()
    ]
    outlines.queen_weights(spark, write_inputs(tmp_path, area_shapes=squares), out_dir)
    assert_same_rows(read_published_csv(out_dir, "reports/islands"), [("far", "5")])


def test_strict_spatial_join_reports_all_violations_without_truncation(
    spark, tmp_path, out_dir
):
    names = {
        problem: [f"{problem} {n}" for n in range(150)]
        for problem in ("duplicate_shape", "no_ranking", "no_shape")
    }
    indicators = wide(
        *(
            (name, float(n), None)
            for n, name in enumerate(names["duplicate_shape"] + names["no_shape"])
        )
    )
    indexed_names = enumerate(names["duplicate_shape"] * 2 + names["no_ranking"])
    shapes = [
        (i, name, "EPSG:4326", [[make_square(i, 0, 1)]]) for i, name in indexed_names
    ]
    data_dir = write_inputs(tmp_path, area_indicators=indicators, area_shapes=shapes)
    with pytest.raises(
        ValidationError, match="450 violation.*150 no_ranking, 150 no_shape"
    ) as exc_info:
        outlines.spatial_join_check(spark, data_dir, out_dir, strict=True)
    assert out_dir in exc_info.value.path in str(exc_info.value)
    expected = [
        (problem, name) for problem, area_names in names.items() for name in area_names
    ]
    assert_same_rows(spark.read.parquet(exc_info.value.path), expected)


def test_revalidation_reports_every_file_before_raising(spark, tmp_path, out_dir):
    entries = [(i, i, "poverty" if i % 3 else "rain") for i in range(300)]
    specs = [{"dataset": "poverty", "value_column": "poverty_rate"}]
    rows = [(1, 1, "poverty", "A", 2024, "5")]
    data_dir = write_inputs(
        tmp_path, manifest_entries=entries, indicator_rows=rows, dataset_specs=specs
    )
    with pytest.raises(ValidationError) as exc_info:
        cleaning.revalidate_current_files(spark, data_dir, out_dir, strict=True)
    counts = {"failed": 199, "no_contract": 100}
    assert (
        exc_info.value.counts == counts
        and spark.read.parquet(exc_info.value.path).count() == 299
    )
    assert Workspace(spark, out_dir).read_record("reports/revalidation") == {
        "succeeded": False,
        "passed": 1,
        **counts,
    }
    assert len(read_published_csv(out_dir, "reports/revalidated_files")) == 300


@pytest.fixture(scope="module")
def benchmark_dir(tmp_path_factory):
    """Write four areas with scaled poverty and IPM of (0, 0.2, 0.8, 1) and scaled expenditure of (0, 0.8, 0.2, 1).

    Participation is non-null only for the first and last areas, so the primary index equals scaled expenditure. The
    benchmark ranks areas in the same order as poverty. Each series has a centered sum of squares of 0.68, and their
    centered sum of cross-products is 0.32.
    """
    rows = [("a", 10.0, 9.0), ("b", 2.0, None), ("c", 8.0, None), ("d", 0.0, 1.0)]
    need_values = [0.0, 2.0, 8.0, 10.0]
    indicators = wide(
        *rows,
        poverty_rate=need_values,
        ipm=need_values[::-1],
        stunting_rate=need_values,
    )
    return write_inputs(
        tmp_path_factory.mktemp("benchmark"), area_indicators=indicators
    )


def test_dropping_one_of_two_collinear_indicators_ties_middle_areas(
    spark, benchmark_dir
):
    columns = [
        "dropped_indicator",
        "rank_spearman",
        "max_shift",
        "max_shift_area",
        "explained_without",
    ]
    result_df = robustness.leave_one_indicator_out(spark, benchmark_dir).select(
        *columns, "explained_with"
    )
    explained_variance_ratio = (1.02 + (0.34**2 + 2 * 0.32**2) ** 0.5) / 2.04
    assert_same_rows(
        result_df,
        [
            *(
                (name, 0.9**0.5, 1, "b", 1 / 1.36, explained_variance_ratio)
                for name in ("poverty_rate", "ipm")
            ),
            ("expenditure_per_capita", 1.0, 0, "a", 1.0, explained_variance_ratio),
            ("participation_rate", 1.0, 0, "a", None, None),
        ],
    )


def test_only_expenditure_method_swaps_middle_area_ranks(spark, benchmark_dir):
    result_df = robustness.method_comparison(spark, benchmark_dir, top_n=2).where(
        "index_method != 'pca'"
    )
    assert_same_rows(
        result_df.select(
            "index_method",
            "pearson_r",
            "spearman_r",
            "rank_spearman",
            "top_overlap",
            "max_shift",
        ),
        [
            *((name, 1.0, 1.0, 1.0, 2, 0) for name in ("poverty_rate", "ipm")),
            ("expenditure_per_capita", 0.32 / 0.68, 0.8, 0.8, 1, 1),
        ],
    )


def test_primary_and_benchmark_agree_on_low_and_critical_but_swap_middle_tiers(
    spark, benchmark_dir
):
    tiers = ["Low", "Medium", "High", "Critical"]
    observed_pairs = set(zip(tiers, ["Low", "High", "Medium", "Critical"]))
    expected = [
        (*pair, int(pair in observed_pairs), (pair in observed_pairs) / 4)
        for pair in product(tiers, repeat=2)
    ]
    assert_same_rows(
        robustness.benchmark_tier_agreement(spark, benchmark_dir), expected
    )


def test_score_on_tier_boundary_gets_lower_tier_and_is_borderline(spark, ladder_dir):
    result_df = ranking.tier_method_summary(spark, ladder_dir).where(
        "tier_method IN ('policy', 'quartile')"
    )
    lower_tiers = [(1, "Low", None, 0.25, 2, 1), (2, "Medium", 0.25, 0.5, 1, 1)]
    upper_tiers = {
        "policy": [(3, "High", 0.5, 0.75, 0, 0), (4, "Critical", 0.75, None, 2, 0)],
        "quartile": [(3, "High", 0.5, 0.875, 1, 1), (4, "Critical", 0.875, None, 1, 0)],
    }
    assert_same_rows(
        result_df,
        [
            (method, *tier)
            for method, tiers in upper_tiers.items()
            for tier in lower_tiers + tiers
        ],
    )


def test_pca_gives_collinear_indicators_higher_loadings(spark, benchmark_dir):
    expenditure_weight = (math.sqrt(0.34**2 + 2 * 0.32**2) - 0.34) / 0.32
    weights = {
        "poverty_rate": 1,
        "ipm": 1,
        "expenditure_per_capita": expenditure_weight,
    }
    loadings = [
        (name, weight / math.hypot(1, 1, expenditure_weight), 0.5)
        for name, weight in weights.items()
    ]
    assert_same_rows(
        indices.pca_loadings(spark, benchmark_dir).select(
            "indicator", "loading", "fit_mean"
        ),
        loadings,
    )
    score_b = (0.4 + 0.8 * expenditure_weight) / (2 + expenditure_weight)
    scores = zip("abcd", [0.0, score_b, 1 - score_b, 1.0])
    assert_same_rows(
        indices.index_pca(spark, benchmark_dir).select("area", "score"), scores
    )
    assert_same_rows(
        robustness.rank_stability(spark, benchmark_dir).drop("variance_variant"),
        [
            (top_n, 4, 0.8, 0.68 / 3, (0.8 - score_b) / 2, 4, 4 / top_n, 1, "b")
            for top_n in (5, 10)
        ],
    )


def test_equal_weights_index_averages_non_null_scaled_indicators(spark, benchmark_dir):
    scaled_df = (
        indices.scale_indicators(spark, benchmark_dir)
        .where("area = 'b'")
        .drop("area", "n_present")
    )
    assert_same_rows(
        scaled_df,
        [
            ("poverty_rate", 2.0, 0.2, 0.0, 10.0, 0),
            ("ipm", -8.0, 0.2, -10.0, 0.0, 0),
            ("expenditure_per_capita", -2.0, 0.8, -10.0, 0.0, 0),
            ("participation_rate", None, None, -9.0, -1.0, 2),
        ],
    )
    expected = [("a", 4, 0.0, 4), ("b", 3, 0.4, 3), ("c", 3, 0.6, 2), ("d", 4, 1.0, 1)]
    assert_same_rows(
        indices.index_equal_weights(spark, benchmark_dir).drop("data_completeness"),
        expected,
    )


def test_weight_sensitive_area_moves_down_with_refit_breaks_and_up_with_fixed_breaks(
    spark, tmp_path
):
    rows = wide(
        ("a", 8.0, 8.0),
        ("b", 6.0, None),
        ("c", 3.0, None),
        ("d", 0.0, 0.0),
        ("weight", 0.0, 8.0),
    )
    data_dir = write_inputs(tmp_path, area_indicators=rows)
    scenarios = ["-20%", "-10%", "+0%", "+10%", "+20%"]
    assert_same_rows(
        robustness.tier_stability_refit(spark, data_dir).select(
            "scenario", "break_2", "break_3", "n_changed"
        ),
        zip(
            scenarios,
            [0.3, 0.4, 0.25, 0.25, 0.25],
            [0.625] * 4 + [0.7],
            [1, 1, 0, 0, 0],
        ),
    )
    assert_same_rows(
        robustness.tier_stability_fixed(spark, data_dir).select(
            "scenario", "n_up", "n_down", "stable_fraction"
        ),
        [*((scenario, 0, 0, 1.0) for scenario in scenarios[:4]), ("+20%", 1, 0, 0.8)],
    )


def test_cleaning_handles_duplicates_conflicts_total_rows_and_missing_areas(
    spark, tmp_path
):
    rows = [
        (1, "C", 2024, "1"),
        (2, "A", 2023, "5"),
        (2, " a", 2023, "5.0"),
        (2, "B", 2024, "7"),
        (2, "B", 2024, "6"),
    ]
    data_dir = write_inputs(
        tmp_path,
        indicator_rows=[
            (n, entry, "ipm", *fields)
            for n, (entry, *fields) in enumerate([*rows, (2, "Total", 2025, "9")])
        ],
        manifest_entries=[(1, 1, "ipm"), (2, 1, "ipm")],
        area_list=[(code, name, False) for code, name in enumerate("ABC")],
        area_aliases=[],
        dataset_specs=[{"dataset": "ipm", "value_column": "ipm"}],
    )
    assert_same_rows(
        cleaning.manifest_latest(spark, data_dir).select("entry_id"), [(2,)]
    )
    assert_same_rows(
        cleaning.conflicting_keys(spark, data_dir), [("ipm", "B", 2024, 2, 6.0, 7.0, 3)]
    )
    assert_same_rows(cleaning.missing_areas(spark, data_dir), [("ipm", "C")])
    assert_same_rows(
        cleaning.missing_data_report(spark, data_dir),
        [("ipm", 5, 1, 1, 3, 1, 2, 1, "2023,2024")],
    )
    latest_df = cleaning.latest_observations(spark, data_dir).select(
        "area", "row_id", "reading"
    )
    assert_same_rows(latest_df, [("A", 1, 5.0), ("B", 3, 7.0)])
