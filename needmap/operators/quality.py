"""Data contract validation. Checks return violations as rows; the strict variants write them all and then raise."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.errors import ValidationError
from needmap.functions.numeric import is_out_of_bounds
from needmap.functions.text import is_blank, plain_decimal
from needmap.operators.datasets import Datasets
from needmap.operators.frames import (
    nested_literal,
    join_dimension,
    with_bucket,
    with_column_once,
)
from needmap.session import materialize
from needmap.sources.workspace import Workspace
from needmap.specs import WIDE_COLUMNS, WideColumn

# Sample violations of each kind to include in an error message, which also gives the path to the full set.
EXAMPLES_PER_KIND = 3

# The bounds that a dataset's specification sets on each of its files. All are inclusive; null means unchecked.
FILE_BOUNDS = ["min_areas", "max_areas"]
LINE_BOUNDS = ["min_year", "max_year", "min_value", "max_value"]
_LINE_RULES = {
    "year_below": "ref_year < min_year",
    "year_above": "ref_year > max_year",
    "value_below": "reading < min_value",
    "value_above": "reading > max_value",
    "non_numeric": "non_numeric",
}

Bounds = tuple[float | None, float | None]


def require_no_violations(
    violations: DataFrame,
    subject: str,
    workspace: Workspace | None = None,
    kind_col: str | None = None,
) -> None:
    """If there are ``violations``, publish them all as ``violations/<subject>`` and raise a ``ValidationError``.

    The error includes the output path and the violation count for each value of ``kind_col``. Without a ``workspace``
    they are written to the shared folder.
    """
    materialized = materialize(violations)
    label = F.coalesce(F.col(kind_col), F.lit("other")) if kind_col else F.lit(subject)
    if counts := dict(sorted(materialized.groupBy(label).count().collect())):
        workspace = workspace or Workspace(materialized.sparkSession)
        table_name = f"violations/{subject.replace(' ', '_')}"
        workspace.publish(table_name, materialized)
        sorted_violations = materialized.orderBy(*materialized.columns)
        examples = [
            row.asDict()
            for kind in counts
            for row in sorted_violations.where(label == kind).take(EXAMPLES_PER_KIND)
        ]
        descriptions = [
            ", ".join(f"{column}={value!r}" for column, value in row.items())
            for row in examples
        ]
        raise ValidationError(
            subject, descriptions, counts, workspace.current(table_name).path
        )


def violation_counts(area_col: str) -> list[Column]:
    """Return aggregates that count one file's rows, distinct areas and violations of each rule.

    The input needs the columns ``ref_year``, ``reading``, ``non_numeric`` and ``LINE_BOUNDS``.
    """
    return [
        F.count("*").alias("n_rows"),
        F.count_distinct(area_col).alias("n_areas"),
        *(
            F.expr(f"count_if({condition}) AS n_{rule}")
            for rule, condition in _LINE_RULES.items()
        ),
    ]


def broken_rules() -> Column:
    """Return an array with the ``rule_name`` and ``observed`` count of each rule a file violates, sorted by name.

    Reads the ``FILE_BOUNDS`` columns and the ``violation_counts``, which are null for an empty file.
    """
    n_areas_expr = "coalesce(n_areas, 0)"
    rules = {
        "empty": ("n_rows IS NULL", "0L"),
        "too_few_areas": (f"{n_areas_expr} < min_areas", n_areas_expr),
        "too_many_areas": (f"{n_areas_expr} > max_areas", n_areas_expr),
        **{rule: (f"n_{rule} > 0", f"n_{rule}") for rule in _LINE_RULES},
    }
    violations = (
        F.expr(
            f"if({condition}, struct('{rule}' AS rule_name, {observed} AS observed), NULL)"
        )
        for rule, (condition, observed) in sorted(rules.items())
    )
    return F.array_compact(F.array(*violations))


def check_file_contracts(
    entries: DataFrame, lines: DataFrame, specs: Datasets
) -> DataFrame:
    """Add ``broken_rules`` to manifest ``entries``; null where the dataset has no indicator contract.

    Lines are aggregated during the scan and only the counts are joined to the entries, so no task sorts or buffers
    lines.
    """
    line_counts = _aggregate_line_counts(lines, specs.indicators)
    with_dataset = join_dimension(
        line_counts, entries.select("entry_id", "dataset"), ["entry_id"], "inner"
    )
    violation_aggs = (
        F.expr(f"sum(if({condition}, n_lines, 0)) AS n_{rule}")
        for rule, condition in _LINE_RULES.items()
    )
    with_bounds = specs.indicators.attach(with_dataset, *LINE_BOUNDS)
    file_counts = with_bounds.groupBy("entry_id").agg(
        F.sum("n_lines").alias("n_rows"), *violation_aggs
    )
    area_counts = lines.groupBy("entry_id").agg(
        F.count_distinct("area_name").alias("n_areas")
    )
    enriched = specs.attach(entries, "value_column", *FILE_BOUNDS, how="left")
    enriched = enriched.join(file_counts, "entry_id", "left").join(
        area_counts, "entry_id", "left"
    )
    return enriched.select(
        *entries.columns,
        F.when(F.isnotnull("value_column"), broken_rules()).alias("broken_rules"),
    )


def _aggregate_line_counts(lines: DataFrame, specs: Datasets) -> DataFrame:
    """Pre-aggregate each file into groups of ``n_lines`` lines that validate identically under every contract.

    The manifest determines which contract applies, not the line. Readings on the same side of every contract's bounds
    violate the same rules under any of them, so the minimum reading represents its group.
    """
    bounds = specs.table.select("min_value", "max_value").collect()
    bucket_cols = []
    parsed = with_column_once(lines, "reading", plain_decimal("raw_value"))
    for name, sign in (("min_value", 1), ("max_value", -1)):
        edges = sorted(
            {
                sign * row[name]
                for row in bounds
                if row[name] is not None and not math.isnan(row[name])
            }
        )
        parsed = parsed.withColumns(
            {
                "signed": sign * F.col("reading"),
                "edges": nested_literal(edges, "array<double>"),
            }
        )
        bucket_cols.append(f"n_{name}s_met")
        parsed = with_bucket(parsed, bucket_cols[-1], "signed", "edges", len(edges))
    non_numeric = (F.isnull("reading") & ~is_blank("raw_value")).alias("non_numeric")
    grouped = parsed.groupBy(
        "entry_id", "ref_year", non_numeric, F.isnull("reading"), *bucket_cols
    )
    line_counts = grouped.agg(
        F.min("reading").alias("reading"), F.count("*").alias("n_lines")
    )
    return line_counts.select(
        "entry_id", "ref_year", "reading", "non_numeric", "n_lines"
    )


@dataclass(frozen=True)
class TableContract:
    """Table-level constraints. Bounds are inclusive, None means unbounded, and missing values pass."""

    columns: Sequence[str]
    ranges: Mapping[str, Bounds] = field(default_factory=dict)
    distinct_values: Mapping[str, Bounds] = field(default_factory=dict)
    unique_key: str | None = None
    expected_rows: int | None = None


class ColumnAudit(NamedTuple):
    n_missing: int
    n_below: int
    n_above: int
    n_non_numeric: int


@dataclass(frozen=True)
class TableAudit:
    n_rows: int
    columns: dict[str, ColumnAudit]
    violations: list[str]

    def require_valid(self, subject: str) -> None:
        if self.violations:
            raise ValidationError(subject, self.violations)


def build_wide_table_contract(
    expected_rows: int | None = None, columns: Sequence[WideColumn] = WIDE_COLUMNS
) -> TableContract:
    return TableContract(
        columns=["area", *(name for column in columns for name in column.fields)],
        ranges={column.name: (column.low, column.high) for column in columns},
        unique_key="area",
        expected_rows=expected_rows,
    )


def is_in_range(columns: Sequence[WideColumn] = WIDE_COLUMNS) -> Column:
    """Return whether all non-missing values of a wide-table row are within their bounds."""
    return ~F.array_contains(
        F.array(
            *(
                is_out_of_bounds(F.col(spec.name), spec.low, spec.high)
                for spec in columns
            )
        ),
        True,
    )


def audit_table(df: DataFrame, contract: TableContract) -> TableAudit:
    """Check ``df`` against every rule of ``contract``."""
    dtypes = dict(df.dtypes)
    present_cols = [name for name in contract.columns if name in dtypes]
    audit_exprs = (
        _column_audit_expr(name, dtypes[name], contract.ranges.get(name))
        for name in present_cols
    )
    n_rows, *counts = df.agg(F.count("*"), *audit_exprs).collect()[0]
    column_audits = {
        name: ColumnAudit(*column_counts)
        for name, column_counts in zip(present_cols, counts)
    }

    violations = [
        f"column {name} is missing" for name in contract.columns if name not in dtypes
    ]
    if not n_rows and not violations and contract.expected_rows is None:
        violations.append("the table has no rows")
    if contract.expected_rows not in (None, n_rows):
        violations.append(f"expected {contract.expected_rows} rows, found {n_rows}")
    for name, (low, high) in contract.ranges.items():
        _, *invalid_counts = column_audits.get(name, ColumnAudit(0, 0, 0, 0))
        reasons = (f"below {low}", f"above {high}", "that are not numeric")
        violations += [
            f"{name} has {count} value(s) {reason}"
            for count, reason in zip(invalid_counts, reasons)
            if count
        ]
    for name, (low, high) in contract.distinct_values.items():
        if name in dtypes:
            n_distinct = df.select(name).dropna().distinct().count()
            if (low is not None and n_distinct < low) or (
                high is not None and n_distinct > high
            ):
                violations.append(
                    f"{name} has {n_distinct} distinct value(s), outside {low} to {high}"
                )
    if contract.unique_key in dtypes and (
        n_duplicates := n_rows - df.select(contract.unique_key).distinct().count()
    ):
        violations.append(
            f"{n_duplicates} row(s) repeat an earlier {contract.unique_key}"
        )
    return TableAudit(n_rows, column_audits, violations)


def _column_audit_expr(name: str, dtype: str, bounds: Bounds | None) -> Column:
    """Return one aggregate expression that computes the fields of a ``ColumnAudit`` as an array."""
    value = F.nanvl(name, F.lit(None)) if dtype in ("float", "double") else F.col(name)
    if bounds is None:
        return F.array(F.count_if(value.isNull()), *[F.lit(0)] * 3)
    numeric_value = plain_decimal(value) if dtype == "string" else value
    is_non_numeric = (
        numeric_value.isNull() & ~is_blank(value) if dtype == "string" else F.lit(False)
    )
    return F.array(
        *map(
            F.count_if,
            (
                value.isNull(),
                numeric_value < bounds[0],
                numeric_value > bounds[1],
                is_non_numeric,
            ),
        )
    )
