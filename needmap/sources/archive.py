"""Raw archive that stores one immutable, checksummed file per ingested table.

Tasks read and write the files directly, because Spark's writers cannot set exact file names. The manifest tracks
which files exist, so the archive never needs a directory listing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needmap.functions.csv_text import split_csv_fields, split_csv_records, unquoted
from needmap.kernels.files import read_file_chunks, write_sorted_files
from needmap.operators.frames import join_dimension, union_all, with_column_once
from needmap.operators.quality import require_no_violations
from needmap.operators.ranks import with_row_index
from needmap.session import materialize, materialize_as_table, task_count
from needmap.sources.geojson import MIRROR_PROVIDER, parse_features
from needmap.sources.manifest import Manifest
from needmap.sources.storage import make_filesystem_factory
from needmap.sources.workspace import Workspace

PIECE_BYTES = 1 << 20
# Number of files whose line counts are summed in a single task.
FILES_PER_SECTION = 4096
STAMP_FORMAT = "%Y-%m-%dT%H%M%SZ"
# Prefix of every archived table's source_url.
ARCHIVED_SOURCE_PREFIX = "landed://"
_TIMESTAMP_COLUMN = "archive_stamp"
_CHECKSUM_COLUMNS = ["file_path", "sha256", "found"]
_CHUNK_KEY = ["file_no", "lines_before"]
_WRITE_RESULT_SCHEMA = (
    "source_id long, file_path string, sha256 string, file_size_bytes long"
)


class Archive:
    """Manages the tables under ``raw/<dataset>/<UTC timestamp>/`` in a workspace, and their manifests.

    Tables that passed validation are logged in ``manifest``. Those archived without passing are logged in ``rejected``.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.manifest = Manifest(workspace)
        self.rejected = Manifest(workspace, "rejected")

    def begin(self) -> datetime:
        """Start or resume a run and return its timestamp.

        The timestamp is persisted before any write and reused until the run has logged its tables. A restarted run
        therefore resolves to the same paths and keeps existing files if they are unchanged.
        """
        if not self.workspace.is_current(_TIMESTAMP_COLUMN, "open"):
            self.workspace.publish_record(
                _TIMESTAMP_COLUMN,
                datetime.now(UTC).isoformat(timespec="seconds"),
                "open",
            )
        return datetime.fromisoformat(self.workspace.read_record(_TIMESTAMP_COLUMN))

    def store(
        self, tables: DataFrame, lines: DataFrame, timestamp: datetime
    ) -> DataFrame:
        """Write the ``tables`` that are not logged yet and return their manifest entries, without IDs.

        ``tables`` has one row per ``source_id`` with the manifest fields known up front, the ``file_name``, and the
        ``opening`` and ``closing`` text. ``lines`` has ``source_id``, ``line_no`` and the body ``text``, including line
        terminators. Each table is written as one file with a SHA-256 checksum, regardless of size. Spark sorts the
        text so that it is contiguous in the Arrow buffers, which a task hashes and writes as they stream in.
        """
        dataset = F.regexp_replace("dataset", r"\W", "_")
        path = F.concat_ws(
            "/",
            F.lit("raw"),
            dataset,
            F.lit(timestamp.strftime(STAMP_FORMAT)),
            "file_name",
        )
        pending = materialize_as_table(
            self.rejected.unlogged(self.manifest.unlogged(tables))
        )
        parts = [
            pending.select(
                "source_id", path.alias("path"), F.col("opening").alias("text")
            ),
            join_dimension(
                lines, pending.select("source_id"), ["source_id"], "left_semi"
            ),
            pending.select("source_id", F.col("closing").alias("text")),
        ]
        write_results = (
            union_all(
                part.withColumn("part_no", F.lit(part_no))
                for part_no, part in enumerate(parts)
            )
            .repartition(task_count(tables.sparkSession), "source_id")
            .sortWithinPartitions("source_id", "part_no", "line_no")
            .select("source_id", "path", F.col("text").cast("binary"))
            .mapInArrow(_make_writer(self.workspace), _WRITE_RESULT_SCHEMA)
        )
        entries = pending.join(write_results, "source_id").drop("opening", "closing")
        return materialize(
            entries.withColumns(
                {"fetched_at": F.lit(timestamp), "fetch_status": F.lit("success")}
            )
        )

    def log(self, entries: DataFrame) -> None:
        """Log the entries returned by ``store`` in source order. Mirror entries go last so that they become current."""
        passed = entries.where("validation_status = 'passed'")
        is_mirror = F.col("dataset_version") == MIRROR_PROVIDER
        self.rejected.append(
            entries.where("validation_status != 'passed'"), "source_id"
        )
        for condition in (~is_mirror, is_mirror):
            self.manifest.append(passed.where(condition), "source_id")

    def finish(self) -> None:
        """Close the run so that the next one gets a new timestamp."""
        self.workspace.publish_record(_TIMESTAMP_COLUMN, None, "closed")

    def read_lines(self, entries: DataFrame, first_row_id: int = 1) -> DataFrame:
        """Read the archived CSV tables in ``entries`` in the ``indicator_rows`` format, numbering rows by office.

        Row IDs are derived from the line counts of preceding chunks, which avoids sorting or shuffling individual rows.
        """
        chunks = (
            self._read_pieces(entries, ".csv")
            .withColumn("records", split_csv_records("content"))
            .drop("content")
        )
        chunks = self._verified(materialize(chunks)).withColumn(
            "n_headers", F.expr("int(lines_before = 0)")
        )
        # Spark estimates chunk size from the manifest entries, so without the hint it would broadcast all the files.
        with_offsets = chunks.join(
            _compute_chunk_offsets(chunks).hint("shuffle_hash"), _CHUNK_KEY
        )
        records = with_offsets.select(
            "entry_id",
            "dataset",
            "first_position",
            "n_headers",
            F.posexplode("records"),
        )
        parsed = with_column_once(
            records.where("pos >= n_headers"), "fields", split_csv_fields("col")
        )
        name, year, value, category = (
            F.nullif(unquoted(F.get("fields", index)), F.lit("")) for index in range(4)
        )
        return parsed.select(
            (F.expr("first_position + pos - n_headers") + first_row_id).alias("row_id"),
            "entry_id",
            "dataset",
            name.alias("area_name"),
            year.try_cast("int").alias("ref_year"),
            value.alias("raw_value"),
            category.alias("category"),
        )

    def read_features(self, entries: DataFrame) -> DataFrame:
        """Read the archived FeatureCollections in ``entries``, which are stored with one feature per line.

        Returns a unique ``shape_id``, ``office_id``, ``provider``, a 1-based ``feature_no``, ``area_name``,
        ``geometry_type`` and ``geom``. Lines are parsed on read, and only the parsed result is materialized.
        """
        chunks = self._read_pieces(entries, ".geojson")
        lines = chunks.select("*", F.posexplode(F.split("content", ",?\n"))).selectExpr(
            "if(lines_before + pos BETWEEN 1 AND logged_rows AND col != '', int(lines_before + pos), NULL) feature_no",
            "shiftleft(file_no, 32) + feature_no AS shape_id",
            "office_id",
            "dataset_version AS provider",
            "col AS feature",
            *_CHECKSUM_COLUMNS,
        )
        return (
            self._verified(materialize_as_table(parse_features(lines)))
            .dropna(subset="feature_no")
            .drop(*_CHECKSUM_COLUMNS)
        )

    def _verified(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, or raise if any file is missing or fails checksum verification."""
        mismatches = (
            df.where("found IS NOT NULL AND NOT found <=> sha256")
            .select(_CHECKSUM_COLUMNS)
            .distinct()
        )
        require_no_violations(mismatches, "archived files that changed", self.workspace)
        return df

    def _read_pieces(self, entries: DataFrame, suffix: str) -> DataFrame:
        """Read the archived files ending in ``suffix`` as chunks aligned to record boundaries."""
        tables = entries.where(
            F.col("source_url").startswith(ARCHIVED_SOURCE_PREFIX)
            & F.col("file_path").endswith(suffix)
        )
        manifest_cols = [
            "entry_id",
            "office_id",
            "dataset",
            "dataset_version",
            "logged_rows",
            "file_path",
            "sha256",
        ]
        indexed_files = with_row_index(
            materialize(tables.select(manifest_cols)),
            "file_no",
            "office_id",
            "entry_id",
        )
        schema = f"{indexed_files.schema.toDDL()}, lines_before long, content binary, found string"
        repartitioned = indexed_files.repartition(
            task_count(entries.sparkSession), "entry_id"
        )
        chunks = repartitioned.mapInArrow(_make_reader(self.workspace, schema), schema)
        return chunks.withColumn("content", F.col("content").cast("string"))


def _compute_chunk_offsets(pieces: DataFrame) -> DataFrame:
    """Compute each chunk's line offset across all files. The single-partition window only sees one row per section."""
    count_exprs = (
        f"file_no div {FILES_PER_SECTION} AS section",
        "greatest(size(records) - n_headers, 0) AS n_lines",
    )
    counts = materialize(pieces.selectExpr(*_CHUNK_KEY, *count_exprs))
    section_totals = counts.groupBy("section").agg(F.sum("n_lines").alias("n_lines"))
    section_offset = F.sum("n_lines").over(Window.orderBy("section")) - F.col("n_lines")
    local_offset = F.sum("n_lines").over(
        Window.partitionBy("section").orderBy(*_CHUNK_KEY)
    ) - F.col("n_lines")
    with_offsets = counts.join(
        F.broadcast(section_totals.select("section", section_offset.alias("before"))),
        "section",
    )
    return with_offsets.select(
        *_CHUNK_KEY, (F.col("before") + local_offset).alias("first_position")
    )


def _make_writer(workspace: Workspace) -> Callable:
    root = workspace.root
    filesystem_factory = make_filesystem_factory(workspace.spark, workspace.root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = filesystem_factory()
        if filesystem.get_file_info(_TIMESTAMP_COLUMN).type == fs.FileType.NotFound:
            raise OSError(
                f"{root} is not shared: this executor does not see what the application wrote there"
            )
        if results := [
            {"source_id": key, **info._asdict()}
            for key, info in write_sorted_files(filesystem, batches)
        ]:
            yield pa.RecordBatch.from_pylist(results)

    return write_partition


def _make_reader(workspace: Workspace, schema: str) -> Callable:
    """Build a ``mapInArrow`` function that yields one row per chunk and batches small files together.

    The last chunk of each file carries the computed checksum in ``found``.
    """
    filesystem_factory = make_filesystem_factory(workspace.spark, workspace.root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    chunk_bytes = PIECE_BYTES

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = filesystem_factory()
        buffer = []
        buffered_bytes = 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            lines_before = 0
            for _, content, checksum in read_file_chunks(
                filesystem, entry["file_path"], chunk_bytes
            ):
                buffer.append(
                    entry
                    | {
                        "lines_before": lines_before,
                        "content": content,
                        "found": checksum,
                    }
                )
                lines_before += content.count(b"\n")
                buffered_bytes += len(content) + len(entry["file_path"])
                if buffered_bytes >= chunk_bytes:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return read_partition
