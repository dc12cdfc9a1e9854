"""Spark execution helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from needmap.errors import SpecificationError
from needmap.llm.kernels.arrays import slice_by_size, byte_view
from needmap.llm.kernels.words import Tiles, by_tiles
from needmap.operators.frames import with_column_once
from needmap.session import task_count

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = 8 << 20
BLOCK_BYTES = 1 << 19

BatchFunction = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def require(condition: bool, message: str) -> None:
    if not condition:
        raise SpecificationError(message)


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate ``struct`` once per row and expand the given fields into top-level columns."""
    temp_col = unique_column_name(df, "_fields")
    return (
        with_column_once(df, temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    This does not affect results. The setting is left in place because Spark only reads it when the caller executes
    the plan.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of enclosed writes as soon as they finish, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns in ``schema``, computed from Arrow batches of ``input_col``. No other column is sent to Python.

    ``make_batch_fn`` is called once per task and returns the function that computes the output columns for a batch.
    """
    output_schema = StructType.fromDDL(schema)
    field_names = output_schema.names

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for batch in batches:
            compute = compute or make_batch_fn()
            yield pa.StructArray.from_arrays(compute(batch), field_names)

    limit_arrow_batch_size(df.sparkSession)
    return with_struct_fields(
        df, F.arrow_udf(process_batches, output_schema)(input_col), field_names
    )


def with_text_blocks(
    docs: DataFrame, schema: str, compute: BatchFunction, text_col: str = "text"
) -> DataFrame:
    """Apply ``with_batch_columns`` to whole texts in small blocks.

    Intermediate arrays can be many times larger than their input, so small blocks keep memory usage low.
    """

    def compute_in_blocks(texts: pa.Array) -> list[pa.Array]:
        block_results = [
            compute(texts[block])
            for block in slice_by_size(np.diff(byte_view(texts)[1]) + 256, BLOCK_BYTES)
        ]
        return [
            pa.chunked_array(column).combine_chunks() for column in zip(*block_results)
        ]

    return with_batch_columns(
        docs, text_or_empty(text_col).cast("binary"), schema, lambda: compute_in_blocks
    )


def with_text_tiles(
    docs: DataFrame, schema: str, compute: Callable[[Tiles], Sequence[pa.Array]]
) -> DataFrame:
    """Variant of ``with_text_blocks`` for computations that can process a long text one tile at a time."""
    return with_batch_columns(
        docs,
        text_or_empty().cast("binary"),
        schema,
        lambda: partial(by_tiles, compute=compute),
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Null ids and labels other than 0 or 1 are ignored. Duplicate ids are resolved by taking the maximum label and text.
    Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    repartitioned = sampled_docs.repartition(task_count(docs.sparkSession), "doc_id")
    return repartitioned.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
