"""Tests for descriptive statistics, correlations and group comparisons on sparse or degenerate data."""

import math

import pytest
from needmap.functions.numeric import estimate_distinct_count
from needmap.operators import stability
from needmap.session import create_local_df
from tests.support import records


def pairs(spark, rows):
    area_rows = [(f"area {i}", *row, "full") for i, row in enumerate(rows)]
    return create_local_df(
        spark,
        area_rows,
        "area string, score double, rate double, data_completeness string",
    ).repartition(3)


def make_regional_scores_df(spark, **scores):
    rows = [
        (f"{region} {n}", region, value)
        for region, values in scores.items()
        for n, value in enumerate(values)
    ]
    return create_local_df(
        spark, rows, "area string, region_name string, score double"
    ).repartition(3)


def test_distinct_count_estimate_ignores_duplicates_order_and_partitioning(spark):
    range_dfs = [
        spark.range(0, 30_000, 1, 1),
        spark.range(89_999, -1, -1, 1),
        spark.range(0, 60_000, 1, 7),
    ]
    name_dfs = (df.selectExpr("string(id % 30000) AS name") for df in range_dfs)
    (estimate,) = {
        df.agg(estimate_distinct_count("name")).first()[0] for df in name_dfs
    }
    assert estimate == pytest.approx(30_000, rel=0.03)


def test_nulls_are_dropped_before_ranking_and_ties_can_exceed_top_n(spark):
    df = pairs(
        spark, [(0.9, 0.9), (0.9, 0.9), (0.9, 0.9), (1.0, None), (0.2, 0.1), (0.1, 0.2)]
    )
    (metrics,) = records(
        stability.build_ranked_pairs(df, "score", ["rate"], "variant").agg(
            *stability.rank_agreement_metrics(2)
        )
    )
    assert (metrics["n_compared"], metrics["top_overlap_fraction"]) == (5, 1.5)
    assert (metrics["max_shift"], metrics["max_shift_area"]) == (1, "area 4")
