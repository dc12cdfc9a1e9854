"""Incremental refresh of the wide table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.functions.text import name_key
from needmap.operators.frames import max_row_per_key, join_dimension, union_all
from needmap.operators.merging import merge_latest, latest_year_first, diff_wide_tables
from needmap.operators.provenance import compute_checksum, get_current_entry_ids
from needmap.plans.inputs import RawData
from needmap.session import materialize, materialize_as_table
from needmap.sources.logs import AppendOnlyLog
from needmap.sources.tables import SCHEMAS
from needmap.sources.upserts import UpsertTable
from needmap.sources.workspace import Workspace, read_files

LIVE_TABLE = "live_wide_table"
CHANGES_REPORT = "reports/wide_table_changes"
_SNAPSHOT_TABLE = f"{LIVE_TABLE}_basis"


def refresh_merged_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    built_at: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert changes into ``live_wide_table`` so that it matches a full rebuild, and return the change report.

    The initial load uses the entries fetched before ``built_at``. A refresh reads raw rows only from newly current
    files, and re-merges only the areas affected by those files, the files they supersede, or a changed name or alias.
    If the inputs are unchanged, nothing is written and the previous report is returned.
    """
    workspace = Workspace(spark, out_dir)
    raw = RawData(spark, data_dir).with_stored_areas()
    name_lookup = materialize_as_table(
        union_all([raw.dictionary, raw.areas]).select("name_key", "area")
    )
    if not live_wide_table(workspace).log.n_appends:
        _apply_incremental_update(
            workspace,
            raw,
            raw.manifest.where(F.col("fetched_at") < F.lit(built_at)),
            name_lookup,
            is_build=True,
        )
    _apply_incremental_update(workspace, raw, raw.manifest, name_lookup)
    return workspace.read(CHANGES_REPORT)


def live_wide_table(workspace: Workspace) -> UpsertTable:
    """Return the table maintained by ``refresh_merged_table``. ``revision`` is the refresh that last changed a row."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return max_row_per_key(df, ["area"], F.col("revision"))

    schema = f"{SCHEMAS['area_indicators']}, in_range boolean, revision int"
    return UpsertTable(
        workspace, LIVE_TABLE, schema, get_latest_records, live="in_range IS NOT NULL"
    )


def get_preferred_line_log(workspace: Workspace) -> AppendOnlyLog:
    """Return the log of merge candidates: the latest row per dataset and name in each file that was ever current."""
    return AppendOnlyLog(
        workspace,
        f"{LIVE_TABLE}_lines",
        f"{SCHEMAS['indicator_rows']}, name_key string",
    )


def _apply_incremental_update(
    workspace: Workspace,
    raw: RawData,
    manifest: DataFrame,
    name_lookup: DataFrame,
    is_build: bool = False,
) -> None:
    """Update the table from the last applied input snapshot (current files and names) to the current snapshot.

    The upsert runs last and carries the snapshot's tag, so an interrupted run leaves the table and snapshot consistent.
    """
    table = live_wide_table(workspace)
    line_log = get_preferred_line_log(workspace)
    snapshot = union_all(
        [get_current_entry_ids(manifest).select("entry_id"), name_lookup]
    )
    tag = ("built-" if is_build else "") + compute_checksum(snapshot)[1]
    if (applied_tag := table.log.last_tag) == tag:
        return
    prev_paths = [
        version.path
        for version in workspace.versions(_SNAPSHOT_TABLE)
        if version.tag == applied_tag
    ][-1:]
    prev_snapshot = (
        read_files(raw.spark, prev_paths, snapshot.schema, "parquet")
        if prev_paths
        else snapshot.limit(0)
    )
    snapshot = workspace.store(_SNAPSHOT_TABLE, snapshot, tag)
    signed_df = union_all(
        [
            snapshot.withColumn("side", F.lit(1)),
            prev_snapshot.withColumn("side", F.lit(-1)),
        ]
    )
    snapshot_diff = materialize_as_table(
        signed_df.groupBy(snapshot.columns)
        .agg(F.sum("side").alias("side"))
        .where("side != 0")
    )

    new_entries = snapshot_diff.where("side > 0 AND entry_id IS NOT NULL").select(
        "entry_id"
    )
    if (min_entry_id := new_entries.agg(F.min("entry_id")).first()[0]) is not None:
        # Entry IDs increase in arrival order, so this lower bound lets the scan skip rows from older files.
        recent_lines = raw.table("indicator_rows").where(
            (F.col("entry_id") >= min_entry_id) & F.isnotnull("ref_year")
        )
        lines = join_dimension(recent_lines, new_entries, ["entry_id"], "left_semi")
        lines = max_row_per_key(
            lines,
            ["entry_id", "dataset", "area_name"],
            F.struct(-latest_year_first(), F.expr("~row_id")),
        )
        line_log.append(lines.withColumn("name_key", name_key("area_name")), tag)

    lines = line_log.read()
    current_entries = snapshot.select("entry_id").dropna()
    affected_name_keys = (
        join_dimension(
            lines, snapshot_diff.select("entry_id").dropna(), ["entry_id"], "left_semi"
        )
        .select("name_key")
        .distinct()
    )
    affected_dfs = [
        name_lookup.dropna().join(affected_name_keys, "name_key"),
        snapshot_diff,
        *([] if prev_paths else [table.read()]),
    ]
    affected_areas = materialize_as_table(
        union_all(df.select("area") for df in affected_dfs).dropna().distinct()
    )
    affected_names = name_lookup.join(affected_areas, "area", "left_semi")
    lines = join_dimension(
        join_dimension(lines, affected_names.dropna(), ["name_key"], "left_semi"),
        current_entries,
        ["entry_id"],
        "left_semi",
    )
    merged_df = merge_latest(
        lines.drop("name_key"),
        affected_names.dropna(),
        affected_names.where("name_key IS NULL"),
    )
    if not is_build:
        # An area that is no longer listed gets a tombstone (a row of nulls), which deletes it.
        merged_df = materialize(affected_areas.join(merged_df, "area", "left"))
        existing_df = table.read().drop("revision")
        existing_df = materialize(existing_df.join(affected_areas, "area", "left_semi"))
        workspace.publish(
            CHANGES_REPORT, diff_wide_tables(existing_df, merged_df), tag=tag
        )
        merged_df = merged_df.subtract(existing_df.select(merged_df.columns))
    table.upsert(merged_df.withColumn("revision", F.lit(table.log.n_appends)), tag)
