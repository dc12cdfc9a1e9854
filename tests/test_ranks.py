"""Tests for distributed ranking and row indexing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from needmap.operators.histograms import (
    iter_search_results,
    unpivot_to_series,
    quantile_search,
)
from needmap.operators.ranks import (
    bucket_search,
    with_group_ranks,
    with_row_index,
    with_ranks,
)
from needmap.session import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, settings

RNG = np.random.default_rng(3)
COLUMNS = ["area", "x_rank", "x_mid_rank", "x_percentile"]


@pytest.mark.parametrize(
    "values",
    [
        RNG.random(500).round(2).tolist(),
        [0.5] * 400 + [None] * 300 + RNG.random(300).tolist(),
        [0.1] * 200 + [float(np.nextafter(0.1, 1))] * 200 + [0.0, -0.0, -1e300, 1e300],
        [7.0] * 50,
        [None, None],
        [1.0],
        [],
    ],
    ids=[
        "ties",
        "hot value and nulls",
        "adjacent hot values",
        "constant",
        "all null",
        "one row",
        "empty",
    ],
)
def test_ranks_match_brute_force(spark, values):
    df = create_local_df(spark, enumerate(values), "area bigint, x double").repartition(
        3
    )
    expected = [
        (area, *rank_values)
        for area, rank_values in enumerate(brute_force.ranks(values))
    ]
    assert_same_rows(with_ranks(df, ["x"]).select(COLUMNS), expected)


@pytest.mark.parametrize("n_groups", [2, 3000])
def test_groups_and_columns_are_ranked_independently(spark, n_groups):
    groups = np.where(RNG.random(9000) < 0.4, 0, RNG.integers(0, n_groups, 9000))
    x = np.where(RNG.random(9000) < 0.4, 0.25, RNG.random(9000))
    y = RNG.random(9000).round(1)
    df = create_local_df(
        spark,
        zip(range(9000), groups, x, y),
        "area bigint, office bigint, x double, y double",
    )
    expected = []
    for group in np.unique(groups):
        areas = np.flatnonzero(groups == group).tolist()
        area_ranks = zip(
            areas,
            brute_force.ranks(x[areas].tolist()),
            brute_force.ranks(y[areas].tolist()),
        )
        expected += [
            (area, *x_ranks, y_ranks[0]) for area, x_ranks, y_ranks in area_ranks
        ]
    if n_groups == 2:
        assert_same_rows(
            with_ranks(df, ["x", "y"], {"office": [1, 7, 0]}).select(
                *COLUMNS, "y_rank"
            ),
            expected,
        )
    assert_same_rows(
        with_group_ranks(df, "x", ["office"]).select(COLUMNS),
        [row[:-1] for row in expected],
    )


@pytest.mark.parametrize("hot", ["0.5d", "NULL"])
def test_hot_value_does_not_skew_partitions(spark, hot):
    df = spark.range(60_000).selectExpr(
        "id AS area", f"if(id % 2 = 0, {hot}, id / 60000) AS x"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        partition_stats = (
            with_ranks(df, ["x"])
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("x_rank"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 60_000 / 5


def test_rank_buckets_are_yielded_before_slower_search_rescans(spark):
    df = spark.range(20_001).selectExpr("id / 20000 AS x")
    histograms = []

    def median_search(bins):
        histograms.append(bins)
        return quantile_search([0.5])(bins)

    results = iter_search_results(
        unpivot_to_series(df, ["x"]), [(0, bucket_search(df)), (0, median_search)]
    )
    _, cumulative_counts, _ = next(results)
    assert cumulative_counts[-1] == 20_001 and len(histograms) == 1
    assert list(results) == [[0.5]] and len(histograms) > 1


def test_row_index_handles_clustered_ids(spark):
    df = spark.range(40_000).selectExpr(
        "id", "1000000 * (id div 3777) + id % 3777 AS sequence"
    )
    assert (
        with_row_index(df, "position", "sequence").where("position = id").count()
        == 40_000
    )


def test_row_index_is_contiguous_and_ordered(spark):
    sort_keys = [
        -(2**63),
        2**63 - 1,
        5,
        5,
        *RNG.integers(-(2**62), 2**62, 300).tolist(),
    ]
    df = create_local_df(spark, enumerate(sort_keys), "area bigint, sequence bigint")
    indexed_df = with_row_index(df, "position", "sequence", "area").orderBy(
        "sequence", "area"
    )
    assert [row.position for row in indexed_df.collect()] == list(range(len(sort_keys)))
    assert with_row_index(df.where("area < 0"), "position", "sequence").collect() == []
