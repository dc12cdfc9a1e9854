"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from needmap.functions.nested import let, record
from needmap.llm.bpe import Vocabulary, encode_texts
from needmap.llm.execution import limit_arrow_batch_size, require
from needmap.llm.kernels.bins import TournamentTree
from needmap.session import task_count

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_GROUP = 4096


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into full-length chunks plus a remainder.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). A document that fits in one sequence is never split. Null or
    empty text produces only ``end_id``. Every input row is treated as a document, including duplicates and rows with a
    null id. Other columns are ignored.
    """
    require(capacity > 0, "capacity must be positive")

    def split_into_chunks(ids: Column) -> Column:
        n_tokens = (F.length(ids) / 4).cast("long")
        return F.transform(
            F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity)),
            lambda start: record(
                start=start,
                length=F.least(n_tokens - start, F.lit(capacity)),
                doc_tokens=n_tokens,
                ids=F.substring(ids, (4 * start + 1).cast("int"), 4 * capacity),
            ),
        )

    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary, packed=True)
    return encoded.select(
        "doc_id",
        F.inline(
            let(F.concat("ids", F.lit(end_id.to_bytes(4, "little"))), split_into_chunks)
        ),
    )


def compute_group_count(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the group count for ``pack_pieces`` that keeps group size independent of corpus size."""
    return max(1, math.ceil(docs.count() / documents_per_group))


def pack_pieces(
    chunks: DataFrame, n_groups: int, *, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``chunk_documents``, filling sequences contiguously from 0.

    Documents are assigned to ``n_groups`` groups by a seeded hash, which mixes sources and is deterministic across
    retries. Within a group, chunks are placed longest first into the first sequence with enough space, with ties broken
    by ``doc_id`` and ``start``. Each task streams its chunks and keeps only a tournament tree of remaining capacity in
    memory. Other columns are passed through.
    """
    require(n_groups > 0 and capacity > 0, "n_groups and capacity must be positive")
    spark = chunks.sparkSession
    limit_arrow_batch_size(spark)
    # sequence_id temporarily holds the group id until the chunk is assigned to a sequence.
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "doc_tokens"), F.lit(n_groups))
    rows = chunks.drop("sequence_id", "offset").withColumn("sequence_id", group)
    n_tasks = min(n_groups, max(task_count(spark), n_groups // 8))
    rows = rows.repartitionById(n_tasks, (F.col("sequence_id") % n_tasks).cast("int"))
    rows = rows.sortWithinPartitions("sequence_id", F.desc("length"), "doc_id", "start")

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = tree = None
        for batch in batches:
            sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
            for i, (group_id, length) in enumerate(
                zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
            ):
                if length is None or not 0 < length <= capacity:
                    raise ValueError(
                        f"a piece of length {length} does not fit a sequence of {capacity}"
                    )
                if group_id != current_group:
                    current_group = group_id
                    tree = TournamentTree(capacity)
                bin_index, offsets[i] = tree.place(length)
                sequence_ids[i] = bin_index * n_groups + group_id
            assigned = batch.drop_columns("sequence_id").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield assigned.append_column("offset", pa.array(offsets))

    return rows.mapInArrow(
        assign_sequences, StructType(list(rows.schema)).add("offset", "long")
    )


def assemble_sequences(
    packed: DataFrame, *, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate the output of ``pack_pieces`` into one row per sequence.

    Each row has the token ``ids``, ``n_tokens`` before padding, and the position of each chunk in ``pieces``. Sequences
    are padded to ``capacity`` with ``pad_id``, unless their length is a power of two.
    """
    chunk_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(chunk_struct)).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.concat(
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
        ),
        padding,
    )
    chunk_metadata = F.transform("pieces", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), "n_tokens", chunk_metadata.alias("pieces")
    )
