"""Tests for ranking, robustness and release jobs not fully covered by the reference SQL, and their outputs."""

import math
import shutil
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from needmap.errors import FitError
from needmap.plans import indices, ranking, refresh, robustness, sensitivity
from needmap.sources.workspace import Workspace
from needmap.specs import FOUR_TIERS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_rows,
    read_published_csv,
    records,
    stated,
    write_inputs,
    write_table,
)

TIERS = dict(enumerate(FOUR_TIERS))
THREE_INDICATOR_DIRECTIONS = {
    "poverty_rate": 1,
    "ipm": -1,
    "expenditure_per_capita": -1,
}
TWO_INDICATOR_DIRECTIONS = {"expenditure_per_capita": -1, "participation_rate": -1}


def scaled(rows, directions, reference_rows=None):
    """Min-max scale indicators using the ranges of ``reference_rows`` (default ``rows``); NaN if missing or constant."""
    values, reference_values = (
        np.array([[row[name] for name in directions] for row in table], float)
        * list(directions.values())
        for table in (rows, reference_rows or rows)
    )
    low = np.fmin.reduce(reference_values)
    high = np.fmax.reduce(reference_values)
    return (values - low) / np.where(high > low, high - low, np.nan)


def row_means_ignoring_nan(dimensions):
    return [
        None if np.isnan(row).all() else float(np.nanmean(row)) for row in dimensions
    ]


def stop(*_, **__):
    raise InterruptedError


def test_rankings_are_published_in_rank_order_with_report(spark, data_dir, out_dir):
    rows = records(ranking.build_rankings(spark, data_dir, out_dir))
    ranks = [
        float(row["score_rank"] or math.inf)
        for row in read_published_csv(out_dir, "rankings")
    ]
    assert len(ranks) == len(rows) and ranks == sorted(ranks) and ranks[-1] == math.inf
    report = Workspace(spark, out_dir).read_record("reports/rankings")
    assert report["areas_per_tier"]["Critical"] == sum(
        row["tier_jenks"] == "Critical" for row in rows
    )
    assert report["n_flagged"] == sum(row["tier_boundary_flag"] for row in rows)


def test_ranking_publishes_nothing_on_fit_error(spark, small_dir, tmp_path, out_dir):
    rows = [
        {**row, "participation_rate": 90.0}
        for row in read_input_rows(small_dir, "area_indicators")
    ]
    with pytest.raises(FitError, match="participation_rate is constant"):
        ranking.build_rankings(
            spark, write_inputs(tmp_path, area_indicators=rows), out_dir
        )
    assert not Path(out_dir).exists()


def test_index_accepts_custom_weights_indicators_and_dimensions(spark, small_dir):
    rows = read_input_rows(small_dir, "area_indicators")
    areas, (poverty, education) = [row["area"] for row in rows], scaled(
        rows, {"poverty_rate": 1, **TWO_INDICATOR_DIRECTIONS}
    ).T[::2]
    poverty_only_df = indices.index_single(
        spark, small_dir, indicator="poverty_rate", include_education=False
    )
    assert_same_rows(
        poverty_only_df.select("area", "score"),
        zip(areas, row_means_ignoring_nan(poverty[:, None])),
    )
    reweighted_df = indices.index_single(
        spark, small_dir, indicator="poverty_rate", weights={"education_access": 1.0}
    )
    assert_same_rows(
        reweighted_df.select("area", "score"),
        zip(areas, row_means_ignoring_nan(np.c_[poverty, education, education])),
    )
    clamped_df = robustness.weight_sensitivity(spark, small_dir, shifts=[-0.8, 0.025])
    assert_same_rows(
        clamped_df.select("scenario", "socioeconomic_weight"),
        [("-80%", 0.0), ("+2.5%", 0.525)],
    )


def test_each_office_is_fitted_independently(spark, data_dir):
    office_by_area = {
        row["area"]: row["office_id"]
        for row in read_input_rows(data_dir, "area_hierarchy")
    }
    rows_by_office, expected = defaultdict(list), []
    for row in read_input_rows(data_dir, "area_indicators"):
        rows_by_office[office_by_area.get(row["area"])].append(row)
    rows_by_office.pop(None, None)
    for office, rows in rows_by_office.items():
        scores = row_means_ignoring_nan(scaled(rows, TWO_INDICATOR_DIRECTIONS))
        breaks = brute_force.natural_breaks(
            [score for score in scores if score is not None]
        )
        for row, score, (rank, _, percentile) in zip(
            rows, scores, brute_force.ranks(scores)
        ):
            tier = TIERS.get(brute_force.tier_number(score, breaks))
            expected.append((row["area"], office, score, rank, percentile, tier))
    assert_same_rows(ranking.rankings_by_office(spark, data_dir), expected)


@pytest.mark.parametrize("breaks", ["fixed", "refit"])
def test_tier_changes_are_reported(spark, small_dir, out_dir, breaks):
    counts = getattr(robustness, f"tier_stability_{breaks}")(
        spark, small_dir, out_dir
    ).collect()
    tier_changes = read_published_csv(out_dir, f"reports/tier_changes_{breaks}")
    assert len(tier_changes) == sum(row.n_changed for row in counts) > 0
    assert all(row["tier_before"] != row["tier_after"] for row in tier_changes)


def test_refresh_applies_alias_changes_and_added_and_removed_areas(
    spark, tmp_path, out_dir
):
    indicator_rows = [
        (n, 1, "poverty", name, 2020 + n, str(n))
        for n, name in enumerate(["Hill", "The Port", "Bay", "Old", "New"])
    ]
    inputs = {"indicator_rows": indicator_rows, "manifest_entries": [(1, 1, "poverty")]}
    table = refresh.live_wide_table(Workspace(spark, out_dir))
    for alias_target, area_names in (
        ("Hill", ["Hill", "Bay", "Old"]),
        ("Cape", ["Hill", "Bay", "New", "Cape", "Bare"]),
    ):
        areas = [(code, name, False) for code, name in enumerate(area_names)]
        data_dir = write_inputs(
            tmp_path / alias_target,
            area_list=areas,
            area_aliases=[("The Port", alias_target)],
            **inputs,
        )
        changes_df = refresh.refresh_merged_table(spark, data_dir, out_dir)
        assert_same_rows(
            table.read().drop("revision"), stated(data_dir, "merge_indicators")
        )
    expected_changes = {
        "Hill": "updated",
        "Old": "removed",
        "New": "added",
        "Cape": "added",
    }
    assert_same_rows(changes_df.select("area", "change_kind"), expected_changes.items())
    assert_same_rows(table.read().where("revision < 2").select("area"), [("Bay",)])


def test_sensitivity_report_includes_all_sections_and_verdicts(
    spark, small_dir, out_dir
):
    report = {
        row[:3]: row
        for row in sensitivity.sensitivity_report(spark, small_dir, out_dir).collect()
    }
    assert len(report) == len(read_published_csv(out_dir, "reports/sensitivity"))
    assert len({section for section, _, _ in report}) == 9
    min_spearman = min(
        stated(small_dir, "weight_sensitivity")["rank_spearman"].to_pylist()
    )
    assert report[
        "verdict", "weight_grid", "lowest_rank_spearman"
    ].value == pytest.approx(min_spearman)

    for assumption in ("vintage", "missing_policy", "pca_basis", "tier_boundaries"):
        assert report["verdict", assumption, "is_stable"].detail in (
            "stable",
            "sensitive",
        )

    findings = [
        ("c", "x", "loading_shift", 0.2),
        ("d", "x", "published_borderline_share", 0.1),
        ("e", "x", "loading_shift", None),
        ("a", "x", "rank_spearman", 0.95),
        ("b", "x", "rank_spearman", 0.99),
        ("b", "y", "top_overlap_fraction", 0.7),
    ]
    *_, overall = sensitivity.assess_findings(
        [sensitivity.Finding(*finding) for finding in findings]
    )
    assert overall.detail == "sensitive to c, b"


def test_excluding_incomplete_areas_changes_top_ranks(spark, data_dir):
    ranks = records(stated(data_dir, "missing_policy_sensitivity"))
    top_ranks = [
        row["rank_excluding"]
        for row in ranks
        if (row["rank_reweighted"] or math.inf) <= 10
    ]
    (agreement,) = sensitivity.compute_policy_agreement(
        robustness.missing_policy_sensitivity(spark, data_dir), 10
    ).collect()
    assert (
        agreement.n_top_excluded == top_ranks.count(None)
        and agreement.top_overlap_fraction < 0.8
    )
    assert agreement.max_shift == max(abs(row["rank_shift"] or 0) for row in ranks)
