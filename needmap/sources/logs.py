"""Append-only tables, stored under ``logs/`` in a workspace, separate from tables whose old versions may expire."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from needmap.errors import MissingInputError
from needmap.session import create_local_df
from needmap.sources.workspace import Workspace, read_files

LOG_FOLDER = "logs"
# Number of same-level segments that are compacted into one segment of the next level.
COMPACTION_FAN_IN = 16


class Segment(NamedTuple):
    """A directory holding the rows of appends ``first`` through ``last``, with the ``tag`` of the last append."""

    path: str
    first: int
    last: int
    tag: str


@dataclass(frozen=True)
class AppendOnlyLog:
    """An append-only table with atomic appends and immutable files.

    Segments are merged by tiered compaction. After n appends, a read opens O(log n) directories and each row has been
    rewritten O(log n) times.
    """

    workspace: Workspace
    name: str
    schema: str
    form: str = "parquet"

    @property
    def n_appends(self) -> int:
        return max(self._segments(), default=0)

    @property
    def last_tag(self) -> str | None:
        segments = self._segments()
        return segments[max(segments)].tag if segments else None

    @property
    def compacts_next(self) -> bool:
        """Whether the next append will trigger a compaction of earlier segments."""
        return (self.n_appends + 1) % COMPACTION_FAN_IN == 0

    def read(self, exclude_tag: str | None = None) -> DataFrame:
        """Return all rows, omitting the last append if its tag is ``exclude_tag``. An unwritten log reads as empty."""
        return self._rows(
            self._covering(
                self.n_appends
                - (exclude_tag is not None and exclude_tag == self.last_tag)
            )
        )

    def append(
        self,
        df: DataFrame,
        tag: str = "",
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df``, unless the last append had the same non-empty ``tag``. This makes job restarts idempotent.

        ``transform`` is applied to each segment before it is written, for example to aggregate or sort its rows.
        """
        if tag and tag == self.last_tag:
            return
        seq_no, span = self.n_appends + 1, 1
        while seq_no % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        if to_compact := [
            segment
            for segment in self._covering(seq_no - 1)
            if segment.first > seq_no - span
        ]:
            df = self._rows(to_compact).unionByName(df)
        version_tag = f"{to_compact[0].first if to_compact else seq_no}.{seq_no}.{tag}"
        self.workspace.publish(
            f"{LOG_FOLDER}/{self.name}",
            transform(df) if transform else df,
            self.form,
            version_tag,
        )

    def merged_folders(self) -> list[str]:
        """Return the segment directories made obsolete by compaction. Only these are safe to expire."""
        live_segments = {
            *self._covering(self.n_appends),
            *self._covering(self.n_appends - 1),
        }
        return [
            segment.path
            for segment in self._segments().values()
            if segment not in live_segments
        ]

    def _segments(self) -> dict[int, Segment]:
        parsed = (
            (path, *tag.split(".", 2))
            for path, tag in self.workspace.versions(f"{LOG_FOLDER}/{self.name}")
        )
        return {
            int(last): Segment(path, int(first), int(last), tag)
            for path, first, last, tag in parsed
        }

    def _covering(self, n_appends: int) -> list[Segment]:
        segments, selected = self._segments(), []
        while n_appends > 0:
            if n_appends not in segments:
                raise MissingInputError(
                    f"append {n_appends} of the log {self.name} is gone from {self.workspace.root}"
                )
            selected.insert(0, segments[n_appends])
            n_appends = selected[0].first - 1
        return selected

    def _rows(self, segments: Sequence[Segment]) -> DataFrame:
        spark = self.workspace.spark
        paths = [segment.path for segment in segments]
        return (
            read_files(spark, paths, self.schema, self.form)
            if paths
            else create_local_df(spark, [], self.schema)
        )
