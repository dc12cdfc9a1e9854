"""Load files into DataFrames with one row per file, as input for the other source modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from needmap.session import task_count


def read_text_files(
    spark: SparkSession, folder: str, id_column: str, pattern: str = "*"
) -> DataFrame:
    """Read each file under ``folder`` that matches ``pattern`` into one row, using a hash of its path as the ID.

    The ``file_name``, ``landed_at`` and ``file_text`` columns match those of ``export_files`` and ``boundary_files``.
    ``file_text`` is null if the file is not valid UTF-8.
    """
    return _files(
        spark,
        folder,
        id_column,
        pattern,
        "try_validate_utf8(string(content)) AS file_text",
    )


def list_files(
    spark: SparkSession, folder: str, id_column: str, pattern: str = "*"
) -> DataFrame:
    """List files like ``read_text_files``, but with ``file_size_bytes`` instead of ``file_text``.

    No files are opened, so this needs far fewer tasks than Spark would plan for reading them.
    """
    return _files(
        spark, folder, id_column, pattern, "length AS file_size_bytes"
    ).coalesce(task_count(spark))


def _files(
    spark: SparkSession, folder: str, id_column: str, pattern: str, extra_expr: str
) -> DataFrame:
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.selectExpr(
        f"xxhash64(path) AS {id_column}",
        "path AS file_path",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS landed_at",
        extra_expr,
    )
