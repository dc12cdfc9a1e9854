"""Jobs that validate, clean and merge the fetched indicator files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.errors import MissingInputError
from needmap.functions.numeric import estimate_distinct_count
from needmap.functions.text import plain_decimal
from needmap.operators import cleaning, merging, names, provenance, quality
from needmap.operators.frames import max_row_per_key, join_dimension
from needmap.operators.provenance import FILE_SERIES_KEY
from needmap.plans.inputs import RawData
from needmap.session import (
    run_concurrently,
    create_local_df,
    materialize,
    materialize_as_table,
)
from needmap.sources.tables import read_with_stored_schema, read_table
from needmap.sources.workspace import Workspace

WIDE_TABLE = "wide_table"
MISSING_DATA_REPORT = "reports/missing_data"


def manifest_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (most recently appended) manifest entry for each office and dataset."""
    return provenance.get_current_entries(
        read_table(spark, data_dir, "manifest_entries")
    )


def read_current_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
) -> DataFrame:
    """Write all raw rows to ``lines`` as CSV partitioned by dataset, and read back typed rows for the current files.

    Raises an error if ``dataset`` is not in the manifest.
    """
    workspace = Workspace(spark, out_dir)
    manifest_df = read_table(spark, data_dir, "manifest_entries").select(
        "entry_id", *FILE_SERIES_KEY, "file_path"
    )
    entries_df = (
        provenance.get_current_entries(manifest_df)
        if dataset is None
        else provenance.require_current_entries(manifest_df, dataset)
    )
    lines_df = RawData(spark, data_dir).lines
    workspace.publish("lines", lines_df, "csv", folders=["dataset"])
    stored_df = workspace.read("lines", lines_df.schema, "csv")
    if dataset is not None:
        stored_df = stored_df.where(F.col("dataset") == dataset)
    return join_dimension(
        stored_df.drop("dataset"), entries_df, ["entry_id"], "inner"
    ).select(
        "row_id",
        *manifest_df.columns,
        F.expr("nullif(area_name, '') AS area_name"),
        "ref_year",
        plain_decimal("raw_value").alias("reading"),
        F.expr("nullif(category, '') AS category"),
    )


def contract_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List the data contract violations of every indicator file in the manifest.

    With ``strict``, any violations are written out and the job fails.
    """
    raw = RawData(spark, data_dir)
    checked_df = quality.check_file_contracts(
        raw.manifest.select("entry_id", "dataset"), raw.lines, raw.datasets
    )
    violations_df = checked_df.select("*", F.inline("broken_rules")).select(
        "entry_id", "rule_name", "dataset", "observed"
    )
    if strict:
        quality.require_no_violations(
            violations_df,
            "broken contract rules",
            Workspace(spark, out_dir),
            "rule_name",
        )
    return violations_df


def revalidate_current_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Revalidate every current indicator file, ignoring the status recorded in the manifest.

    Validation succeeds only if there is at least one file and all files pass. The overall status is written to
    ``reports/revalidation`` and per-file outcomes to ``reports/revalidated_files``. With ``strict``, a failed
    validation raises after both reports are written.
    """
    workspace = Workspace(spark, out_dir)
    raw = RawData(spark, data_dir)
    manifest_df = raw.manifest.where("dataset != 'boundaries'").select(
        *FILE_SERIES_KEY, "entry_id", "file_path"
    )
    entries_df = provenance.get_current_entries(manifest_df)
    results_df = materialize(
        quality.check_file_contracts(entries_df, raw.lines, raw.datasets).selectExpr(
            *entries_df.columns,
            "CASE WHEN broken_rules IS NULL THEN 'no_contract' WHEN size(broken_rules) > 0 THEN 'failed' "
            "ELSE 'passed' END AS outcome",
            "bigint(coalesce(array_size(broken_rules), 0)) AS n_rules_broken",
            "nullif(array_join(broken_rules.rule_name, ','), '') AS broken_rules",
        )
    )
    outcome_counts = dict(results_df.groupBy("outcome").count().collect())
    workspace.publish("reports/revalidated_files", results_df, "csv")
    workspace.publish_record(
        "reports/revalidation",
        {"succeeded": list(outcome_counts) == ["passed"], **outcome_counts},
    )
    if strict and not outcome_counts:
        raise MissingInputError("the manifest lists no indicator file")
    if strict:
        quality.require_no_violations(
            results_df.where("outcome != 'passed'"),
            "current files that do not pass",
            workspace,
            "outcome",
        )
    return results_df


def resolve_area_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Map each distinct raw area name to its canonical area and count its rows.

    With ``strict``, any unmatched names are reported and the job fails.
    """
    raw = RawData(spark, data_dir)
    lines_df = raw.lines.where("area_name IS NOT NULL")
    name_counts_df = lines_df.groupBy("area_name").agg(F.count("*").alias("n_rows"))
    resolve = (
        partial(names.resolve_strictly, workspace=Workspace(spark, out_dir))
        if strict
        else names.with_area
    )
    resolved_df = resolve(name_counts_df, raw.dictionary)
    return resolved_df.select(
        "area_name",
        "n_rows",
        F.isnotnull("area").alias("is_known"),
        "area",
        "area_code",
    )


def canonicalize_lenient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the canonical area to the rows of the current files, dropping unmatched names such as totals.

    The number of rows dropped per name is written to ``reports/dropped_names``.
    """
    raw = RawData(spark, data_dir)
    matched_df, dropped_names_df = names.resolve_names_lenient(
        raw.current_lines, materialize_as_table(raw.dictionary)
    )
    Workspace(spark, out_dir).publish("reports/dropped_names", dropped_names_df, "csv")
    return matched_df.select(
        "row_id", "entry_id", "dataset", "area", "ref_year", "raw_value", "category"
    )


def standardize_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize area names in the current files and drop totals and exact duplicates, keeping conflicts."""
    raw = RawData(spark, data_dir)
    return cleaning.get_clean_observations(
        cleaning.deduplicate_lines(raw.current_lines, raw.dictionary)
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas and years for which the current files report more than one value."""
    return cleaning.find_conflicts(standardize_datasets(spark, data_dir))


def missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the official areas missing from each indicator dataset's current files."""
    raw = RawData(spark, data_dir)
    covered_df = names.with_area(
        raw.current_lines.select("dataset", "area_name").distinct(), raw.dictionary
    )
    return cleaning.find_uncovered_areas(
        covered_df, raw.areas, raw.datasets.indicators.names
    )


def missing_data_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report dropped rows, conflicting keys, and area and year coverage for each dataset."""
    raw = RawData(spark, data_dir)
    return publish_missing_data(
        Workspace(spark, out_dir), *raw.clean(), raw.datasets.indicators.names
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per area and dataset, with its ``row_id`` for tracing wide-table values to the source."""
    raw = RawData(spark, data_dir)
    preferred_df = merging.select_preferred_lines(
        raw.current_lines, raw.dictionary, merging.latest_year_first()
    )
    latest_df = max_row_per_key(
        preferred_df, ["area", "dataset"], F.expr("struct(ref_year, ~row_id)")
    )
    return latest_df.select(
        "dataset", "area", "row_id", "ref_year", "reading", "category"
    )


def merge_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    expected_rows: int | None = None,
) -> DataFrame:
    """Build the wide table: one row per area with each indicator's latest value and its reference year."""
    raw = RawData(spark, data_dir).with_stored_areas()
    return publish_wide_table(
        Workspace(spark, out_dir), raw.merged, raw.areas, expected_rows=expected_rows
    )


def wide_table_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    expected_rows: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count the missing and out-of-range values in each column of the wide table.

    Also validates the key, columns and row count. All violations are written to ``reports/wide_table_check``. With
    ``strict``, any violation fails the job.
    """
    audit = quality.audit_table(
        read_with_stored_schema(spark, data_dir, "area_indicators"),
        quality.build_wide_table_contract(expected_rows),
    )
    Workspace(spark, out_dir).publish_record(
        "reports/wide_table_check", {"violations": audit.violations}
    )
    if strict:
        audit.require_valid("wide table")
    rows = [
        (
            name,
            audit.n_rows,
            stats.n_missing,
            stats.n_below,
            stats.n_above,
            not stats.n_below + stats.n_above,
        )
        for name, stats in audit.columns.items()
        if name != "area"
    ]
    schema = "column_name string, n_rows bigint, n_missing bigint, n_below bigint, n_above bigint, passed boolean"
    return create_local_df(spark, rows, schema)


def approx_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct area count per dataset and year over all file versions, with a standard error under 1%."""
    raw = RawData(spark, data_dir)
    dated_df = raw.lines.where("ref_year IS NOT NULL")
    resolved_df = names.with_area(
        dated_df.groupBy("dataset", "ref_year", "area_name").count(), raw.dictionary
    )
    agg_exprs = [
        F.sum("count").alias("n_lines"),
        estimate_distinct_count("area").alias("approx_areas"),
    ]
    return (
        resolved_df.where("area IS NOT NULL")
        .groupBy("dataset", "ref_year")
        .agg(*agg_exprs)
    )


def publish_missing_data(
    workspace: Workspace,
    deduplicated_df: DataFrame,
    areas_df: DataFrame,
    datasets: Sequence[str],
    tag: str = "",
) -> DataFrame:
    """Publish ``reports/missing_data``, ``reports/missing_areas`` and ``reports/conflicting_keys``."""
    observations_df = cleaning.get_clean_observations(deduplicated_df)

    def build_report() -> DataFrame:
        candidates_df = cleaning.get_clean_observations(
            deduplicated_df.where("may_conflict")
        )
        conflicts_df = workspace.store(
            "reports/conflicting_keys", cleaning.find_conflicts(candidates_df)
        )
        return materialize(
            cleaning.build_coverage_report(
                deduplicated_df, conflicts_df, areas_df.count(), datasets
            )
        )

    report_df, _ = run_concurrently(
        workspace.spark,
        build_report,
        lambda: workspace.publish(
            "reports/missing_areas",
            cleaning.find_uncovered_areas(observations_df, areas_df, datasets),
        ),
    )
    workspace.publish(MISSING_DATA_REPORT, report_df, "csv", tag)
    return report_df


def publish_wide_table(
    workspace: Workspace,
    df: DataFrame,
    areas_df: DataFrame,
    tag: str = "",
    expected_rows: int | None = None,
) -> DataFrame:
    """Validate the merged ``df``, publish its in-range rows as ``wide_table``, and return all rows.

    Out-of-range rows go to ``quarantine/wide_table`` and null counts to ``reports/wide_table``. The row count must
    equal ``expected_rows`` (by default, the number of official areas); otherwise nothing is written.
    """
    merged_df, n_areas = run_concurrently(
        workspace.spark, lambda: materialize(df), areas_df.count
    )
    contract = quality.build_wide_table_contract(
        n_areas if expected_rows is None else expected_rows
    )
    audit = quality.audit_table(merged_df, replace(contract, ranges={}))
    audit.require_valid("merged table")
    null_counts = {name: stats.n_missing for name, stats in audit.columns.items()}
    with workspace.new_version(WIDE_TABLE, tag) as version_dir:
        run_concurrently(
            workspace.spark,
            lambda: merged_df.where("in_range")
            .drop("in_range")
            .write.parquet(version_dir),
            lambda: workspace.publish(
                "quarantine/wide_table", merged_df.where("NOT in_range")
            ),
            lambda: workspace.publish_record(
                "reports/wide_table",
                {"n_rows": audit.n_rows, "null_counts": null_counts},
            ),
        )
    return merged_df
