"""The append-only log of all ingested files, stored as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needmap.operators.frames import join_dimension
from needmap.operators.ranks import with_row_index
from needmap.sources.logs import AppendOnlyLog
from needmap.sources.tables import SCHEMAS
from needmap.sources.workspace import Workspace


class Manifest:
    """The ingestion manifest of a workspace. Appends are atomic."""

    def __init__(self, workspace: Workspace, name: str = "manifest"):
        self.log = AppendOnlyLog(workspace, name, SCHEMAS["manifest_entries"], "json")

    @property
    def n_appends(self) -> int:
        return self.log.n_appends

    def read(self) -> DataFrame:
        """Return all entries. Blank lines are skipped, and an unwritten manifest reads as empty."""
        return self.log.read()

    def adopt(self, entries: DataFrame) -> None:
        """Initialise an empty manifest from existing entries, preserving their ids."""
        if not self.n_appends:
            self.log.append(entries)

    def unlogged(self, candidates: DataFrame) -> DataFrame:
        """Return the ``candidates`` whose ``source_url`` is not yet in the manifest."""
        return join_dimension(
            candidates,
            self.read().select("source_url").distinct(),
            ["source_url"],
            "left_anti",
        )

    def append(self, entries: DataFrame, order_col: str) -> None:
        """Append materialised ``entries``, assigning the next ids in order of the bigint column ``order_col``."""
        if entries.isEmpty():
            return
        existing_df = self.read()
        last_id = (
            (existing_df.agg(F.max("entry_id")).collect()[0][0] or 0)
            if self.n_appends
            else 0
        )
        indexed_df = with_row_index(entries, "entry_id", order_col, "source_url")
        indexed_df = indexed_df.withColumn("entry_id", F.col("entry_id") + last_id + 1)
        self.log.append(indexed_df.to(existing_df.schema))
