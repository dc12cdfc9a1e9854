"""Test skew handling in line deduplication: only skewed areas span partitions, and results are the same either way."""

import pytest
from pyspark.sql import functions as F

from needmap.operators import cleaning
from needmap.session import create_local_df, materialize
from needmap.sources.tables import SCHEMAS
from tests.support import assert_same_rows, get_executed_plan, settings

DICTIONARY_SCHEMA = "name_key string, area string, area_code bigint"


@pytest.mark.parametrize(
    "crowd_lines", [1, 3, 100], ids=["all crowded", "some crowded", "none crowded"]
)
def test_deduplicates_nulls_and_duplicates_regardless_of_skew_threshold(
    spark, monkeypatch, crowd_lines
):
    monkeypatch.setattr(cleaning, "SAMPLE_STEP", 1)
    monkeypatch.setattr(cleaning, "CROWD_LINES", crowd_lines)
    dictionary_df = create_local_df(
        spark,
        [("BAY", "Bay", 1), ("THE PORT", "Bay", 1), ("HILL", "Hill", 2)],
        DICTIONARY_SCHEMA,
    )
    # Synthetic rows with deliberate blanks and duplicates.
    rows = [
        *[(1, 1, "poverty", "Bay", 2024, "12.5", None)] * 2,
        (0, 1, "poverty", " the port", 2024, "12.50", None),
        (2, 1, "poverty", "Bay", 2024, None, None),
        (3, 1, "poverty", "Bay", 2023, "-0", None),
        (4, 1, "poverty", "bay", 2023, "0", None),
        (5, 1, None, "Hill", 2024, "1", None),
        (6, 1, None, "Hill", 2024, "1", ""),
        (7, 1, "ipm", "Bay", None, "-0.0", None),
        (8, 1, "ipm", "Bay", None, "2", None),
        (9, 1, "ipm", None, 2024, "5", None),
        (10, 1, "ipm", "Nation", 2024, "5", None),
        (11, 1, "ipm", "", 2024, "5", None),
    ]
    lines_df = create_local_df(spark, rows, SCHEMAS["indicator_rows"])
    deduplicated_df = materialize(cleaning.deduplicate_lines(lines_df, dictionary_df))
    assert_same_rows(
        deduplicated_df.select(
            *cleaning.OBSERVATION_KEY, "row_id", "n_lines"
        ).withColumn("reading", F.expr("string(reading)")),
        [
            ("poverty", "Bay", 2024, "12.5", None, 0, 3),
            ("poverty", "Bay", 2024, None, None, 2, 1),
            ("poverty", "Bay", 2023, "0.0", None, 3, 2),
            (None, "Hill", 2024, "1.0", None, 5, 1),
            (None, "Hill", 2024, "1.0", "", 6, 1),
            ("ipm", "Bay", None, "0.0", None, 7, 1),
            ("ipm", "Bay", None, "2.0", None, 8, 1),
            ("ipm", None, 2024, "5.0", None, 9, 3),
        ],
    )
    assert_same_rows(
        cleaning.find_conflicts(
            cleaning.get_clean_observations(deduplicated_df.where("may_conflict"))
        ),
        [
            ("poverty", "Bay", 2024, 2, 12.5, 12.5, 0),
            (None, "Hill", 2024, 2, 1.0, 1.0, 5),
        ],
    )
    assert cleaning.deduplicate_lines(lines_df.limit(0), dictionary_df).isEmpty()


def test_only_skewed_areas_are_split_across_partitions(spark):
    names = ["Capital", *(f"Area {i}" for i in range(200))]
    dictionary_df = create_local_df(
        spark,
        [(name.upper(), name, code) for code, name in enumerate(names)],
        DICTIONARY_SCHEMA,
    )
    lines_df = spark.range(22_000).selectExpr(
        "id AS row_id",
        "'poverty' AS dataset",
        "if(id < 2000, 'Area ' || id % 200, 'Capital') AS area_name",
        "int(if(id < 2000, 2010 + id div 200, 2024)) AS ref_year",
        "string(id) AS raw_value",
        "string(NULL) AS category",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        deduplicated_df = cleaning.deduplicate_lines(lines_df, dictionary_df)
        with_partition_df = materialize(
            deduplicated_df.withColumn("task", F.spark_partition_id())
        )
        plan = get_executed_plan(deduplicated_df)
    unskewed_df = with_partition_df.where("area != 'Capital'")
    skewed_df = with_partition_df.where("area = 'Capital'")
    assert unskewed_df.select("area", "task").distinct().count() == 200
    assert unskewed_df.count() == 2000 and unskewed_df.where("may_conflict").isEmpty()
    partition_sizes = [
        row["count"] for row in skewed_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 4000
    assert plan.count("Window [") == 1
