"""Manifest queries and audits: which files are current, and which datasets have been fetched."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needmap.errors import MissingInputError
from needmap.operators.datasets import Datasets, cross_join_datasets
from needmap.operators.frames import max_row_per_key, join_dimension

FILE_SERIES_KEY = ["office_id", "dataset"]


def get_current_entries(manifest: DataFrame) -> DataFrame:
    """Return the last appended entry for each office and dataset, regardless of its timestamp or status."""
    return max_row_per_key(manifest, FILE_SERIES_KEY, F.col("entry_id"))


def get_current_entry_ids(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy(FILE_SERIES_KEY).agg(F.max("entry_id").alias("entry_id"))


def current_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter ``lines`` to current files, excluding files that are superseded or missing from the manifest."""
    return join_dimension(
        lines,
        get_current_entry_ids(manifest).select("entry_id"),
        ["entry_id"],
        "left_semi",
    )


def require_current_entries(
    manifest: DataFrame, dataset: str, version: str | None = None
) -> DataFrame:
    """Return the current entries of ``dataset``, optionally filtered by ``version``. Raise if there are none."""
    entries = get_current_entries(manifest.where(F.col("dataset") == dataset))
    if version is not None:
        entries = entries.where(F.col("dataset_version") == version)
    if entries.isEmpty():
        requested = dataset if version is None else f"{dataset} in version {version}"
        raise MissingInputError(f"the manifest has no current entry for {requested}")
    return entries


def compute_checksum(df: DataFrame) -> tuple[int, str]:
    """Return the row count and a SHA-256 content checksum that is independent of row order and partitioning.

    Each row is hashed with two different salts, and the exact sums of those hashes are digested with the schema.
    """
    hash_inputs = [*df.columns, F.array(*map(F.isnull, df.columns))]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(38,0)"))
        for salt in range(2)
    )
    n_rows, *totals = df.agg(F.count("*"), *hash_sums).collect()[0]
    return (
        n_rows,
        hashlib.sha256(repr((df.dtypes, n_rows, totals)).encode()).hexdigest(),
    )


def build_inventory(manifest: DataFrame, specs: Datasets) -> DataFrame:
    """List every configured dataset for every office in the manifest, with its current file if it has one."""
    entries = get_current_entries(manifest).withColumnRenamed(
        "source_name", "logged_source"
    )
    office_datasets = cross_join_datasets(
        manifest.select("office_id").distinct(), specs.names
    )
    expected = specs.attach(
        office_datasets, "display_name", "unit", "source_name", "required_columns"
    )
    return expected.join(entries, FILE_SERIES_KEY, "left").selectExpr(
        "office_id",
        "dataset",
        "display_name",
        "coalesce(unit, 'n/a') AS unit",
        "entry_id IS NOT NULL AS is_fetched",
        "coalesce(logged_source, source_name) AS source_name",
        "coalesce(dataset_version, 'not yet fetched') AS dataset_version",
        "file_path",
        "fetched_at",
        "logged_rows",
        "file_size_bytes",
        "sha256",
        "validation_status",
        "coalesce(array_join(required_columns, ', '), '(no contract found)') AS required_columns",
    )


def audit_manifest(manifest: DataFrame, lines: DataFrame, specs: Datasets) -> DataFrame:
    """Reconcile ``lines`` with the manifest, returning one row per file and ``problem``, including superseded files.

    A file without an entry is ``unlogged``. An entry is flagged ``no_checksum`` if it lacks one, ``row_count`` if an
    indicator file's count is missing or wrong, ``wrong_dataset`` if any line belongs to another dataset,
    ``wrong_version`` if its version differs from the latest year in its lines, and ``stale_current`` if it is current
    but supersedes a later fetch. Lines are aggregated to one row per file during the scan.
    """
    agg_exprs = (
        "count(*) AS n_lines",
        "array(min(dataset), max(dataset)) AS datasets",
        "max(ref_year) AS last_year",
    )
    file_stats = lines.groupBy("entry_id").agg(*map(F.expr, agg_exprs))
    latest_per_series = manifest.groupBy(FILE_SERIES_KEY).agg(
        F.max("entry_id").alias("last_id"), F.max("fetched_at").alias("newest")
    )
    entries = specs.attach(
        join_dimension(manifest, latest_per_series, FILE_SERIES_KEY),
        "value_column",
        how="left",
    )
    joined = entries.join(file_stats, "entry_id", "full").fillna(0, "n_lines")
    problem_conditions = {
        "unlogged": "last_id IS NULL",
        "no_checksum": "last_id IS NOT NULL AND sha256 IS NULL",
        "row_count": "value_column IS NOT NULL AND NOT logged_rows <=> n_lines",
        "wrong_dataset": "datasets[0] != dataset OR datasets[1] != dataset",
        "wrong_version": "string(last_year) != dataset_version",
        "stale_current": "entry_id = last_id AND fetched_at < newest",
    }
    problems = F.array_compact(
        F.array(
            *(
                F.when(F.expr(condition), name)
                for name, condition in problem_conditions.items()
            )
        )
    )
    detail_cols = [
        *FILE_SERIES_KEY,
        "file_path",
        F.expr("entry_id <=> last_id AS is_current"),
        "logged_rows",
        "n_lines",
    ]
    return joined.select("entry_id", F.explode(problems).alias("problem"), *detail_cols)
