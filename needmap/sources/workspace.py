"""Versioned storage for job outputs.

Each table is stored in numbered version directories, ``<root>/<name>/v000001`` and so on. A version is committed once
its marker file exists, and readers use the latest committed version. Replacing a table is therefore atomic: failed or
interrupted writes are never visible, and readers of the previous version are unaffected. This module never deletes
data. Storage lifecycle rules may expire superseded versions, except under ``logs/``. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from needmap.errors import MissingInputError, SpecificationError
from needmap.session import get_file_system, new_scratch_path, hadoop_path

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Readers and writers share these options so that whitespace, line breaks and nulls round-trip.
FORMAT_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "parquet": {},
    "text": {},
}

_PUBLISHED_MARKER_PREFIX = "_PUBLISHED-"
_RECORD_FILENAME = "record.json"


class Version(NamedTuple):
    """A published version. Its ``tag`` identifies its inputs, so that a restarted job can skip completed work."""

    path: str
    tag: str


class Workspace:
    """Versioned tables and small JSON records under ``root``, on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        location = str(root) if root else new_scratch_path(spark)
        self._files = get_file_system(spark, location)
        self.root = self._files.makeQualified(hadoop_path(spark, location)).toString()

    def versions(self, name: str) -> list[Version]:
        """List the published versions of a table, oldest first."""
        markers = self._glob(name, f"v*/{_PUBLISHED_MARKER_PREFIX}*")
        return sorted(
            (
                Version(*marker.rsplit(f"/{_PUBLISHED_MARKER_PREFIX}", 1))
                for marker in markers
            ),
            key=lambda v: _parse_version_number(v.path),
        )

    def current(self, name: str) -> Version:
        if not (versions := self.versions(name)):
            raise MissingInputError(f"{name} has not been published in {self.root}")
        return versions[-1]

    def is_current(self, name: str, tag: str) -> bool:
        """Return whether the table's latest version has the given ``tag``."""
        return any(version.tag == tag for version in self.versions(name)[-1:])

    @contextmanager
    def new_version(self, name: str, tag: str = "") -> Iterator[str]:
        """Yield the path of a new version directory, and publish it if the block exits without an exception."""
        if not re.fullmatch(r"[\w.-]*", tag):
            raise SpecificationError(f"the tag {tag!r} cannot be part of a file name")
        next_version = 1 + max(
            map(_parse_version_number, self._glob(name, "v[0-9]*")), default=0
        )
        version_folder = f"{self.root}/{name}/v{next_version:06d}"
        yield version_folder
        self._write_text(f"{version_folder}/{_PUBLISHED_MARKER_PREFIX}{tag}", "")

    def publish(
        self,
        name: str,
        df: DataFrame,
        form: str = "parquet",
        tag: str = "",
        folders: Sequence[str] = (),
    ) -> None:
        """Publish ``df`` as a new version of the table, partitioned by the ``folders`` columns."""
        with self.new_version(name, tag) as version_folder:
            write_files(df, version_folder, form, folders)

    def store(
        self, name: str, df: DataFrame, tag: str = "", folders: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` as Parquet and read it back to avoid recomputation."""
        self.publish(name, df, tag=tag, folders=folders)
        return self.read(name, df.schema).select(*df.columns)

    def read(
        self, name: str, schema: StructType | str | None = None, form: str = "parquet"
    ) -> DataFrame:
        return read_files(self.spark, [self.current(name).path], schema, form)

    def publish_record(self, name: str, record: Any, tag: str = "") -> None:
        """Publish a new version of a small JSON record, such as fitted parameters or a summary."""
        with self.new_version(name, tag) as version_folder:
            self.write_record(f"{version_folder}/{_RECORD_FILENAME}", record)

    def read_record(self, name: str) -> Any:
        stream = self._files.open(
            hadoop_path(self.spark, f"{self.current(name).path}/{_RECORD_FILENAME}")
        )
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, path: str, record: Any) -> None:
        self._write_text(path, json.dumps(record, indent=2))

    def _write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(hadoop_path(self.spark, path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _glob(self, name: str, pattern: str) -> list[str]:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{self.root}/{name}")
        statuses = self._files.globStatus(
            hadoop_path(self.spark, f"{escaped_path}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]


def write_files(
    df: DataFrame, path: str, form: str, folders: Sequence[str] = ()
) -> None:
    """Write ``df`` partitioned by the ``folders`` columns, failing if ``path`` already exists."""
    df.write.format(form).options(**FORMAT_OPTIONS[form]).partitionBy(*folders).mode(
        "errorifexists"
    ).save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str | None,
    form: str,
) -> DataFrame:
    reader = spark.read.format(form).options(**FORMAT_OPTIONS[form])
    return (reader.schema(schema) if schema else reader).load(list(paths))


def _parse_version_number(version_folder: str) -> int:
    return int(version_folder.rsplit("/v", 1)[1])
