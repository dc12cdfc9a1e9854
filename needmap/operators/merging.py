"""Merge the datasets into the wide table. Each value keeps its own reference year; missing values are not imputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.functions.labels import first_matching_label
from needmap.functions.text import plain_decimal
from needmap.operators.frames import unpivot_columns, union_all
from needmap.operators.names import with_area
from needmap.operators.quality import is_in_range
from needmap.specs import WIDE_COLUMNS, WideColumn


def latest_year_first() -> Column:
    """Return an ascending sort key that puts the most recent year first."""
    return -F.col("ref_year").cast("bigint")


def select_preferred_lines(
    lines: DataFrame, dictionary: DataFrame, sort_key: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one cleaned observation per raw area name and dataset: the first dated line by ``sort_key``, ``row_id``.

    Deduplicating before the name lookup keeps the join input small, however often a name occurs.
    """
    line = F.struct(
        sort_key.alias("preference"), "row_id", "ref_year", "raw_value", "category"
    )
    deduplicated = (
        lines.where("ref_year IS NOT NULL")
        .groupBy("area_name", "dataset", *by)
        .agg(F.min(line).alias("line"))
    )
    fields = {
        name: F.col(f"line.{name}") for name in ("row_id", "ref_year", "category")
    }
    observations = deduplicated.withColumns(
        {**fields, "reading": plain_decimal("line.raw_value")}
    ).drop("line")
    return (
        with_area(observations, dictionary)
        .where("area IS NOT NULL")
        .drop("area_name", "area_code")
    )


def pivot_observations(
    observations: DataFrame,
    columns: Sequence[WideColumn],
    sort_key: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per area, taking each dataset's reading, year and category from its first dated observation.

    Observations are ordered by ``sort_key``, then ``row_id``.
    """
    line = F.struct(
        sort_key.alias("preference"), "row_id", "ref_year", "reading", "category"
    )
    dated = observations.withColumn("line", F.when(F.isnotnull("ref_year"), line))
    agg_exprs = (
        F.min(F.when(F.col("dataset") == spec.dataset, F.col("line"))).alias(spec.name)
        for spec in columns
    )
    select_exprs = (
        f"{spec.name}.{source} AS {name}"
        for spec in columns
        for source, name in (
            ("reading", spec.name),
            ("category", spec.category),
            ("ref_year", spec.year),
        )
        if name
    )
    return (
        dated.groupBy("area", *by)
        .agg(*agg_exprs)
        .selectExpr("area", *by, *select_exprs)
    )


def merge_observations(
    observations: DataFrame,
    areas: DataFrame,
    columns: Sequence[WideColumn] = WIDE_COLUMNS,
) -> DataFrame:
    """Return a row for each of ``areas`` with every dataset's latest value, even if blank, and an ``in_range`` flag."""
    wide = pivot_observations(
        union_all([observations, areas.select("area")]), columns, latest_year_first()
    )
    return wide.withColumn("in_range", is_in_range(columns))


def merge_latest(
    lines: DataFrame,
    dictionary: DataFrame,
    areas: DataFrame,
    columns: Sequence[WideColumn] = WIDE_COLUMNS,
) -> DataFrame:
    """Run ``merge_observations`` directly on raw lines, cleaning only the most recent ones."""
    return merge_observations(
        select_preferred_lines(
            _filter_by_datasets(lines, columns), dictionary, latest_year_first()
        ),
        areas,
        columns,
    )


def build_validated_panel(
    lines: DataFrame,
    dictionary: DataFrame,
    column_names: Sequence[str],
    sort_key: Column,
    by: Sequence[str],
) -> DataFrame:
    """Build the given wide-table columns per area and ``by``. A selected reading that is out of range becomes null."""
    columns = [column for column in WIDE_COLUMNS if column.name in column_names]
    preferred = select_preferred_lines(
        _filter_by_datasets(lines, columns), dictionary, sort_key, by
    )
    panel = pivot_observations(preferred, columns, sort_key, by)
    validated_cols = (
        F.when(F.col(spec.name).between(spec.low, spec.high), F.col(spec.name)).alias(
            spec.name
        )
        for spec in columns
    )
    return panel.select("area", *by, *validated_cols)


def diff_wide_tables(
    old: DataFrame, new: DataFrame, columns: Sequence[WideColumn] = WIDE_COLUMNS
) -> DataFrame:
    """Return one row per area of ``new`` and dataset whose year, reading or category differs from ``old``."""

    def build_state_struct(side: str, spec: WideColumn) -> Column:
        category = f"{side}.{spec.category}" if spec.category else "string(NULL)"
        fields = f"{side}.{spec.year} AS year, {side}.{spec.name} AS reading, {category} AS category"
        return F.expr(f"struct({fields}) AS {side}")

    joined = new.alias("new").join(old.alias("old"), "area", "left")
    states = {
        spec.dataset: F.struct(
            build_state_struct("old", spec), build_state_struct("new", spec)
        )
        for spec in columns
    }
    change_conditions = {
        "added": F.isnull("states.old.year"),
        "removed": F.isnull("states.new.year"),
    }
    return (
        unpivot_columns(joined, ["area"], states, "dataset", "states")
        .where("states.old != states.new")
        .select(
            "area",
            "dataset",
            first_matching_label(change_conditions, otherwise="updated").alias(
                "change_kind"
            ),
            *(
                F.col(f"states.{side}.{field}").alias(f"{side}_{field}")
                for field in ("year", "reading")
                for side in ("old", "new")
            ),
        )
    )


def _filter_by_datasets(lines: DataFrame, columns: Sequence[WideColumn]) -> DataFrame:
    return lines.where(F.col("dataset").isin([column.dataset for column in columns]))
