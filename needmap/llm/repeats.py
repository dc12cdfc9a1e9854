"""Exact substring deduplication: use suffix arrays to remove passages that appear in an earlier document."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needmap.llm.execution import (
    limit_arrow_batch_size,
    require,
    shuffles_released,
    unique_column_name,
    text_or_empty,
    with_batch_columns,
)
from needmap.llm.kernels import passages
from needmap.llm.kernels.arrays import (
    binary_array,
    byte_view,
    list_array,
    merge_spans,
    lengths_to_offsets,
)
from needmap.session import materialize_as_table, task_count

BUCKET_BYTES = 6 << 20
MAX_HOT_KEYS = 1_000_000
SAMPLING_STEP = 64
# Maximum number of shuffle blocks per batch. Small blocks compress poorly and are slow to fetch.
FAN_OUT = 256

SHUFFLE_BLOCK_SCHEMA = "address int, places binary, texts binary"
SPAN_SCHEMA = "doc_id long, version long, start int, end int"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    width: int = 50,
    anchor: int = 12,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte UTF-8 window that also appears in a document with a smaller id.

    Adds ``removed``, the maximal removed spans as byte offsets ``start`` and ``end`` (exclusive), and ``kept``, the
    remaining bytes. ``kept`` is binary because a span can end inside a multi-byte character. Matches are always
    evaluated against the original input.

    Texts are split into overlapping pieces and partitioned into buckets by ``anchor`` bytes of their content, so that
    identical passages are co-located. Each bucket covers about ``bucket_bytes`` of text. It prunes the pieces that
    provably share nothing with another document, builds suffix arrays over the rest, and finds each passage's first
    document from its suffix array interval. Neither setting affects the result; a longer anchor reduces skew on very
    large corpora.

    All input rows are returned. Null, empty and short texts are unchanged, and repeats within a single document are not
    removed. Rows that share an id are each compared only against smaller ids. Rows with a null id are neither modified
    nor used as a match source. The pieces of a very long text are searched across the cluster, but splitting it needs
    about twenty times its size in memory.
    """
    require(8 <= anchor <= width <= 1024, "8 <= anchor <= width <= 1024 must hold")
    require(bucket_bytes > 0, "bucket_bytes must be positive")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    text = text_or_empty().cast("binary").alias("text")
    n_bytes, n_rows, n_ids = docs.agg(
        F.sum(F.octet_length(text)), F.count(doc_id), F.count_distinct(doc_id)
    ).first()
    # Distinguish texts that share an id by their hash. If ids are unique, use a constant, which compresses far better.
    version = (F.xxhash64(text) if n_ids < n_rows else F.lit(0).cast("long")).alias(
        "version"
    )
    texts = docs.select(doc_id, version, text).where("doc_id IS NOT NULL")
    texts = (
        texts.distinct().sortWithinPartitions("doc_id", "version")
        if n_ids < n_rows
        else texts
    )
    fan_outs = plan_shuffle_levels(
        math.ceil((n_bytes or 0) / bucket_bytes), task_count(spark)
    )
    hot_keys = spark.sparkContext.broadcast(
        _estimate_hot_keys(texts, width, anchor, bucket_bytes)
    )

    def partition_batch(
        batch: pa.RecordBatch, n_groups: int, group_size: int
    ) -> Iterator[tuple]:
        return passages.build_shuffle_blocks(
            batch, width, anchor, hot_keys.value, n_groups, group_size
        )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["address"],
        ):
            blocks = [(row["places"], row["texts"]) for row in bucket]
            for spans in passages.coalesce_spans(
                passages.find_repeated_spans(blocks, width, anchor)
            ):
                yield pa.record_batch(
                    {
                        name: np.ascontiguousarray(spans[name])
                        for name in spans.dtype.names
                    }
                )

    with shuffles_released(spark):
        spans = materialize_as_table(
            _shuffle_to_buckets(texts, partition_batch, fan_outs).mapInArrow(
                search_buckets, SPAN_SCHEMA
            )
        )
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_found")
    spans = spans.select(
        F.struct("doc_id", "version").alias(key_col),
        F.struct("start", "end").alias(spans_col),
    )
    spans = spans.groupBy(key_col).agg(F.collect_list(spans_col).alias(spans_col))
    joined = docs.withColumn(key_col, F.struct(doc_id, version)).join(
        spans, key_col, "left"
    )
    schema = "removed array<struct<start: long, end: long>>, kept binary"
    return with_batch_columns(
        joined,
        F.struct(text, F.col(spans_col).alias("spans")),
        schema,
        _make_span_remover(),
    ).drop(key_col, spans_col)


def plan_shuffle_levels(n_buckets: int, min_tasks: int) -> list[int]:
    """Return the fan-out of each partitioning level. The last level is a local sort; all others are shuffles.

    One shuffle supports up to ``FAN_OUT`` tasks, and two support 65,536 tasks, or about 100 TB.
    """
    n_tasks = max(min_tasks, min(n_buckets, FAN_OUT), math.ceil(n_buckets / FAN_OUT))
    n_shuffles = next(levels for levels in range(1, 64) if FAN_OUT**levels >= n_tasks)
    fan_out = next(
        n_parts for n_parts in range(1, FAN_OUT + 1) if n_parts**n_shuffles >= n_tasks
    )
    return [fan_out] * n_shuffles + [max(1, math.ceil(n_buckets / fan_out**n_shuffles))]


def _shuffle_to_buckets(
    texts: DataFrame, partition_batch: Callable, fan_outs: Sequence[int]
) -> DataFrame:
    """Co-locate each bucket's blocks with a multi-level shuffle. Each level adds one bucket id digit to ``address``.

    Blocks for a group of buckets go to the tasks that will search those buckets, and a given sender always targets the
    same one of those tasks. That task merges the blocks from many senders and repartitions them among its peers. This
    keeps blocks large and limits each task's fan-out, regardless of the total number of tasks.
    """

    def make_partitioner(level: int) -> Callable:
        n_groups = fan_outs[level]
        group_size = math.prod(fan_outs[level + 1 :])
        schema = pa.schema(
            {"address": pa.int32(), "places": pa.binary(), "texts": pa.binary()}
        )

        def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if level:
                    input_blocks = list(
                        zip(batch["places"].to_pylist(), batch["texts"].to_pylist())
                    )
                    prefix, blocks = batch["address"][
                        0
                    ].as_py(), passages.repartition_blocks(
                        input_blocks, n_groups, group_size
                    )
                else:
                    prefix, blocks = 0, partition_batch(batch, n_groups, group_size)
                if rows := [
                    (prefix * n_groups + group, *payload) for group, *payload in blocks
                ]:
                    yield pa.record_batch(list(zip(*rows)), schema)

        return emit_blocks

    *shuffle_fan_outs, buckets_per_task = fan_outs
    blocks_df = texts
    for level in range(len(shuffle_fan_outs)):
        n_peers = math.prod(shuffle_fan_outs[level + 1 :])
        target_partition = F.col("address") * n_peers + F.spark_partition_id() % n_peers
        routed_df = blocks_df.mapInArrow(
            make_partitioner(level), SHUFFLE_BLOCK_SCHEMA
        ).withColumn("receiver", target_partition)
        blocks_df = routed_df.repartitionById(
            math.prod(shuffle_fan_outs), "receiver"
        ).drop("receiver")
    if buckets_per_task > 1:
        blocks_df = blocks_df.mapInArrow(
            make_partitioner(len(shuffle_fan_outs)), SHUFFLE_BLOCK_SCHEMA
        ).sortWithinPartitions("address")
    return blocks_df


def _estimate_hot_keys(
    texts: DataFrame, width: int, anchor: int, bucket_bytes: int
) -> np.ndarray:
    """Estimate from a sample which anchor and core keys would fill more than a quarter of a bucket.

    Hot keys only affect how pieces are partitioned, so the estimate does not need to be exact.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = passages.Windows(batch["text"], width, anchor)
            pieces = windows.pieces()
            key, count = np.unique_counts(
                np.append(pieces.key, windows.split(pieces, windows.half).key)
            )
            yield pa.record_batch({"key": key.view(np.int64), "count": count})

    pieces_per_bucket = 2 * bucket_bytes / (width - anchor + 2)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLING_STEP)) == 0)
    counts = (
        sample.mapInArrow(count_keys, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    hot_keys = counts.where(F.col("count") * SAMPLING_STEP > pieces_per_bucket / 4)
    return (
        hot_keys.orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
        .view(np.uint64)
    )


def _make_span_remover() -> Callable:
    def remove_spans(rows: pa.StructArray) -> tuple[pa.Array, pa.Array]:
        data, offsets = byte_view(rows.field("text"))
        row_ids = np.arange(len(rows)).repeat(
            rows.field("spans").value_lengths().fill_null(0)
        )
        starts, ends = merge_spans(
            *(
                row_ids << 32 | bound.to_numpy()
                for bound in rows.field("spans").flatten().flatten()
            )
        )
        row_ids, starts, ends = starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF

        boundaries = np.column_stack(
            [offsets[row_ids] + starts, offsets[row_ids] + ends]
        ).ravel()
        keep_mask = (np.arange(len(boundaries) + 1) % 2 == 0).repeat(
            np.diff(boundaries, prepend=0, append=len(data))
        )
        n_spans = np.bincount(row_ids, minlength=len(rows))
        remaining_text = binary_array(
            data[keep_mask],
            offsets - lengths_to_offsets(ends - starts)[lengths_to_offsets(n_spans)],
        )
        return (
            list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]), n_spans
            ),
            remaining_text,
        )

    return lambda: remove_spans
