"""Read GeoJSON FeatureCollections of any size by splitting each file across many tasks.

Whether a comma separates two features depends on all the preceding text. Each byte range is therefore first summarized
for both possible start states, inside and outside a string. Prefix sums over a file's ranges then give the actual
state and nesting depth, and each range contributes one candidate split point. The features between two split points
are wrapped in the file's other top-level members to form a small collection, which goes through the regular parser.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needmap.errors import SpecificationError
from needmap.kernels.byte_ranges import excerpt, landmarks, nesting
from needmap.operators.frames import union_all
from needmap.session import (
    get_file_system,
    hadoop_path,
    materialize_as_table,
    task_count,
)
from needmap.sources.files import list_files
from needmap.sources.geojson import read_features
from needmap.sources.storage import make_filesystem_factory

RANGE_BYTES = 4 << 20
_FILE_COLUMNS = ["file_id", "file_path", "file_name", "landed_at", "provider"]


def scan_features(
    spark: SparkSession,
    folder: str,
    provider: Column | str,
    pattern: str = "*",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read files under ``folder`` matching ``pattern`` like ``read_features``, without loading whole files into memory.

    ``provider`` is a name or an expression over ``file_path`` and ``file_name``. A task holds at most twice
    ``range_bytes`` of features, plus one more feature and the file's other top-level members. Each file is scanned
    three times and its text is never shuffled. A file that is corrupt anywhere yields no features, only a single row
    with ``is_readable`` false and a null ``crs``. Zero-byte files are skipped, as in Spark's built-in readers.
    """
    if range_bytes < 1:
        raise SpecificationError("range_bytes must be positive")
    root = (
        get_file_system(spark, folder)
        .makeQualified(hadoop_path(spark, folder))
        .toString()
    )
    files = list_files(spark, folder, "file_id", pattern).withColumn(
        "provider", F.lit(provider)
    )
    ranges = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, file_size_bytes - 1, {range_bytes}L))")
    )
    ranges = ranges.selectExpr(
        *_FILE_COLUMNS,
        "start",
        f"least(start + {range_bytes}, file_size_bytes) AS stop",
    )

    range_stats = _with_file_fields(
        ranges,
        root,
        nesting,
        ["start", "stop"],
        "n_quotes long, outside long, inside long",
    )
    offsets_ddl = "opening long, closing long, comma long"
    offsets = _with_file_fields(
        _with_start_state(range_stats),
        root,
        landmarks,
        ["start", "stop", "in_string", "depth"],
        offsets_ddl,
    )
    chunks = _with_file_fields(
        _build_feature_chunks(offsets),
        root,
        excerpt,
        ["opening", "cut", "until", "closing"],
        "content binary",
    )
    decoded = chunks.selectExpr(
        *_FILE_COLUMNS, "cut", "try_validate_utf8(string(content)) AS file_text"
    )
    return _reassemble_files(materialize_as_table(read_features(decoded)))


def _with_file_fields(
    df: DataFrame,
    root: str,
    read_fn: Callable,
    arg_cols: Sequence[str],
    fields_ddl: str,
) -> DataFrame:
    """Repartition ``df`` and append the columns in ``fields_ddl`` by calling ``read_fn`` on each row's file."""
    filesystem_factory = make_filesystem_factory(df.sparkSession, root)
    prefix = root.rstrip("/") + "/"
    schema = StructType([*df.schema, *StructType.fromDDL(fields_ddl)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = filesystem_factory()
        for row in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(
                row["file_path"].removeprefix(prefix)
            ) as stream:
                values = *row.values(), *read_fn(
                    stream, *(row[name] for name in arg_cols)
                )
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    return df.repartition(
        task_count(df.sparkSession), "file_path", *arg_cols
    ).mapInArrow(read_partition, schema)


def _with_start_state(ranges: DataFrame) -> DataFrame:
    """Add the parser state at the start of each byte range: the ``in_string`` flag and the nesting ``depth``."""
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_state = ranges.withColumn(
        "in_string", F.zeroifnull(F.sum("n_quotes").over(preceding)) % 2 == 1
    )
    return with_state.withColumn(
        "depth",
        F.zeroifnull(F.sum(F.expr("if(in_string, inside, outside)")).over(preceding)),
    )


def _build_feature_chunks(ranges: DataFrame) -> DataFrame:
    """Split each file's features array into chunks from ``cut`` to ``until``. A file without one keeps a single row."""
    file_window = Window.partitionBy("file_path")
    return (
        ranges.withColumn("opening", F.max("opening").over(file_window))
        .withColumn(
            "closing",
            F.min(F.expr("if(closing > opening, closing, NULL)")).over(file_window),
        )
        .select("*", F.posexplode(F.array("opening", "comma")).alias("kind", "cut"))
        .where("if(kind = 0, start = 0, cut BETWEEN opening AND closing)")
        .withColumn(
            "until",
            F.coalesce(F.lead("cut").over(file_window.orderBy("cut")), "closing"),
        )
        .select(*_FILE_COLUMNS, "opening", "cut", "until", "closing")
    )


def _reassemble_files(features: DataFrame) -> DataFrame:
    """Renumber features sequentially within each file, and reject the whole file if any chunk is corrupt.

    An empty chunk is valid only if it is the file's sole chunk. Otherwise it indicates a stray comma.
    """
    file_window = Window.partitionBy("file_path")
    n_features = F.col("n_features")
    chunks = features.groupBy(*_FILE_COLUMNS, "cut", "is_readable").agg(
        F.count("feature_no").alias("n_features")
    )
    has_no_stray_comma = (F.min(n_features).over(file_window) > 0) | (
        F.count("*").over(file_window) == 1
    )
    window_cols = {
        "is_readable": F.bool_and("is_readable").over(file_window) & has_no_stray_comma,
        "n_before": F.sum(n_features).over(file_window.orderBy("cut")) - n_features,
    }
    chunks = materialize_as_table(chunks.withColumns(window_cols))
    valid_features = features.join(
        chunks.where("is_readable").select("file_path", "cut", "n_before"),
        ["file_path", "cut"],
    )
    renumbered = valid_features.withColumn(
        "feature_no", F.col("feature_no") + F.col("n_before")
    )
    corrupt_files = (
        chunks.where("NOT is_readable").select(*_FILE_COLUMNS, "is_readable").distinct()
    )
    return union_all([renumbered.select(features.columns).drop("cut"), corrupt_files])
