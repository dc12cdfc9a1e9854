"""Clean raw lines into observations, and report dropped rows, conflicts and coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needmap.functions.text import plain_decimal
from needmap.operators.datasets import cross_join_datasets
from needmap.operators.frames import nested_literal, union_all
from needmap.operators.names import with_area
from needmap.session import create_local_df, materialize

OBSERVATION_KEY = ["dataset", "area", "ref_year", "reading", "category"]
# A raw name or an area is a hot key at about this many lines or more, estimated from a 1-in-``SAMPLE_STEP`` sample.
CROWD_LINES = 4096
SAMPLE_STEP = 256
# Hot keys are inlined in the query plan as literals, so only this many of the most frequent are used.
MAX_HOT_KEYS = 10_000


def resolve_line_areas(
    lines: DataFrame, dictionary: DataFrame, merge_condition: Column | None = None
) -> DataFrame:
    """Return the lines with their ``area`` (null if unknown), parsed ``reading``, first ``row_id`` and ``n_lines``.

    Duplicate lines are merged before the name lookup, so an area repeated by every office does not skew the join.
    Merging requires a shuffle, which is limited to the lines matching ``merge_condition``. That condition must never
    evaluate to null.
    """
    line_cols = ["dataset", "area_name", "ref_year", "raw_value", "category"]
    merge_condition = F.lit(True) if merge_condition is None else merge_condition
    merged_df = (
        lines.where(merge_condition)
        .groupBy(line_cols)
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("n_lines"))
    )
    unmerged_df = lines.where(~merge_condition).selectExpr(
        *line_cols, "row_id", "1L AS n_lines"
    )
    return with_area(merged_df.unionByName(unmerged_df), dictionary).withColumn(
        "reading", plain_decimal("raw_value")
    )


def deduplicate_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per distinct observation, with its first ``row_id`` and ``n_lines``.

    Unknown names have a null area. Rows are partitioned by area, so later per-area aggregations combine map-side, and
    ``may_conflict`` is false for the only row of a dataset, area and year. Hot areas and unknown names are salted
    across partitions instead, and all their rows are flagged ``may_conflict``. ``lines`` is scanned more than once.
    """
    dictionary = materialize(dictionary)
    is_hot_name, is_hot_area = _hot_key_conditions(lines, dictionary)
    # Adding zero normalises -0.0 to 0.0.
    resolved_df = resolve_line_areas(lines, dictionary, is_hot_name).withColumn(
        "reading", F.col("reading") + 0.0
    )
    salted_df = resolved_df.withColumn(
        "salt", F.when(is_hot_area, F.xxhash64(*OBSERVATION_KEY))
    ).repartition("area", "salt")
    # One sort both deduplicates and detects conflicts; a preceding groupBy would also hold hash maps in memory.
    year_window = Window.partitionBy("area", "salt", "dataset", "ref_year").orderBy(
        "reading", "category"
    )
    full_year_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates_window = year_window.rangeBetween(Window.currentRow, Window.currentRow)
    flagged_df = salted_df.select(
        *OBSERVATION_KEY,
        F.min("row_id").over(duplicates_window).alias("row_id"),
        F.sum("n_lines").over(duplicates_window).alias("n_lines"),
        (
            F.isnotnull("salt")
            | (
                F.count("*").over(duplicates_window)
                < F.count("*").over(full_year_window)
            )
        ).alias("may_conflict"),
        (F.row_number().over(year_window) > F.rank().over(year_window)).alias(
            "is_repeat"
        ),
    )
    return flagged_df.where("NOT is_repeat").drop("is_repeat")


def get_clean_observations(deduplicated_df: DataFrame) -> DataFrame:
    """Return observations with canonical area names, without totals or duplicates. Conflicting readings are kept."""
    return deduplicated_df.where("area IS NOT NULL").select("row_id", *OBSERVATION_KEY)


def find_conflicts(observations: DataFrame) -> DataFrame:
    """Return the areas and years with conflicting observations in a dataset. A null conflicts with a number."""
    return (
        observations.where("ref_year IS NOT NULL")
        .groupBy("dataset", "area", "ref_year")
        .agg(
            F.count("*").alias("n_variants"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.min("row_id").alias("first_row_id"),
        )
        .where("n_variants > 1")
    )


def find_uncovered_areas(
    covered: DataFrame, areas: DataFrame, datasets: Sequence[str]
) -> DataFrame:
    """Return the pairs of ``datasets`` and distinct ``areas`` that are missing from ``covered``.

    The datasets covering an area are aggregated into a bitmask, so the join has one row per area rather than per pair.
    """
    bit_position = F.array_position(
        nested_literal(list(datasets), "array<string>"), F.col("dataset")
    ).cast("int")
    word_sql = "bit_or(if(place div 64 = {}, shiftleft(1L, place % 64), 0L))".format
    bitmask = F.array(
        *(F.expr(word_sql(word_idx)) for word_idx in range(len(datasets) // 64 + 1))
    )
    coverage_df = (
        covered.select("area", bit_position.alias("place"))
        .groupBy("area")
        .agg(bitmask.alias("words"))
    )
    expected_df = cross_join_datasets(
        areas.select("area").join(coverage_df, "area", "left"), datasets
    ).withColumn("place", bit_position)
    return expected_df.where(
        "NOT getbit(words[int(place div 64)], place % 64) <=> 1"
    ).select("dataset", "area")


def build_coverage_report(
    deduplicated_df: DataFrame,
    conflicts: DataFrame,
    n_areas: int,
    datasets: Sequence[str],
) -> DataFrame:
    """Summarise each dataset: input, unknown, duplicate and output rows, conflicts, and area and year coverage."""
    datasets_df = create_local_df(
        deduplicated_df.sparkSession,
        [(name, True) for name in datasets],
        "dataset string, listed boolean",
    )
    combined_df = union_all(
        [deduplicated_df, conflicts.select("dataset", "n_variants"), datasets_df]
    )
    agg_exprs = (
        "coalesce(sum(n_lines), 0) AS rows_in",
        "coalesce(sum(if(area IS NULL, n_lines, 0)), 0) AS rows_unknown",
        "sum(if(area IS NULL, 0, n_lines - 1)) AS rows_duplicate",
        "count(area) AS rows_out",
        "count(n_variants) AS n_conflicts",
        "count(DISTINCT area) AS n_present",
        f"{n_areas} - count(DISTINCT area) AS n_missing",
        "any(listed) AS listed",
    )
    years_df = (
        deduplicated_df.where("area IS NOT NULL")
        .groupBy("dataset")
        .agg(
            F.expr(
                "array_join(CAST(sort_array(collect_set(ref_year)) AS array<string>), ',') AS years_present"
            )
        )
    )
    report_df = (
        combined_df.groupBy("dataset")
        .agg(*map(F.expr, agg_exprs))
        .where("listed")
        .drop("listed")
    )
    return report_df.join(years_df, "dataset", "left").fillna({"years_present": ""})


def _hot_key_conditions(
    lines: DataFrame, dictionary: DataFrame
) -> tuple[Column, Column]:
    """Return two predicates: ``area_name`` is null or a hot key, and ``area`` is null or a hot key.

    They only affect where lines are merged, not the result. Sampling uses a filter because Spark pushes it down below
    any join in ``lines``.
    """
    sample_df = lines.where(F.xxhash64("row_id") % SAMPLE_STEP == 0).select("area_name")
    counts_df = with_area(sample_df, dictionary).rollup("area", "area_name").count()
    hot_keys = (
        counts_df.where(F.col("count") * SAMPLE_STEP >= CROWD_LINES)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )

    def is_hot_key(col_name: str) -> Column:
        return F.isnull(col_name) | F.col(col_name).isin(
            sorted({row[col_name] for row in hot_keys} - {None})
        )

    return is_hot_key("area_name"), is_hot_key("area")
