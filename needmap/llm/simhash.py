"""Near-duplicate detection with SimHash, using pivot distance tables for the Hamming-distance search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needmap.llm.execution import (
    require,
    unique_column_name,
    text_or_empty,
    with_text_blocks,
)
from needmap.llm.kernels.pivots import simhash, find_spanning_edges
from needmap.operators.connectivity import connected_components
from needmap.operators.frames import salted_join, union_all
from needmap.session import core_count, materialize, materialize_as_table, task_count

MAX_CELL_SIZE = 2048


def with_simhash(docs: DataFrame, *, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint``: the bitwise majority vote over the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is treated as a single
    shingle; null or blank text has fingerprint 0. A very long text is hashed in a single task, using about twelve
    times its size in memory.
    """
    require(shingle_words > 0, "shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
            )
        ]

    return with_text_blocks(docs, "fingerprint long", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row; other columns are ignored.

    ``component_id`` is the smallest id in the connected component, where edges link fingerprints within Hamming
    distance ``max_distance``. Null and blank texts are linked like any other, and duplicate rows are preserved. A row
    with a null id still links other rows and joins their group; ``component_id`` is null only if every member's id is.
    """
    fingerprints = with_simhash(
        docs.select("doc_id", "text"), shingle_words=shingle_words
    ).drop("text")
    return group_fingerprints(
        materialize_as_table(fingerprints), max_distance=max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties, including groups where every id is null, are broken by text hash.
    """
    text_hash = F.xxhash64(text_or_empty())
    fingerprints = with_simhash(
        docs.select("doc_id", "text", text_hash.alias("version")),
        shingle_words=shingle_words,
    )
    groups = group_fingerprints(
        materialize_as_table(fingerprints.drop("text")),
        max_distance=max_distance,
        keep_group=True,
    )
    key_col = unique_column_name(docs, "_key")
    row_num_col = unique_column_name(docs, "_place")
    min_id_rows = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives = min_id_rows.groupBy("group", "doc_id").agg(
        F.min("version").alias("version")
    )
    # An inner join on a single plain column leaves the rows partitioned for the window, avoiding another shuffle.
    rows = docs.withColumn(key_col, F.concat_ws(":", "doc_id", text_hash))
    rows = rows.join(
        representatives.select(F.concat_ws(":", "doc_id", "version").alias(key_col)),
        key_col,
    )
    numbered = rows.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered.where(F.col(row_num_col) == 1).drop(key_col, row_num_col)


def group_fingerprints(
    fingerprints: DataFrame,
    *,
    max_distance: int = 3,
    n_pivots: int = 16,
    max_cell: int = MAX_CELL_SIZE,
    keep_group: bool = False,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``. No matching pair is missed.

    Fingerprints are deduplicated, then bucketed into cells of at most ``max_cell`` so that close ones share a cell.
    Within a cell, distances to ``n_pivots`` fixed fingerprints prune candidate pairs and the rest are verified. Each
    cell emits a spanning forest rather than all matching pairs. ``keep_group`` adds ``group``, a label that
    distinguishes groups even when their ``component_id`` is null.
    """
    require(
        0 <= max_distance and 2**max_distance <= max_cell,
        "max_cell must be at least 2 ** max_distance",
    )
    require(n_pivots > 0, "n_pivots must be positive")
    spark = fingerprints.sparkSession
    distinct = materialize_as_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
            )
            complete, pending = np.hsplit(rows, [rows[0].searchsorted(rows[0, -1])])
            yield pa.record_batch(
                find_spanning_edges(*complete, max_distance, n_pivots),
                ["area", "neighbour"],
            )
        yield pa.record_batch(
            find_spanning_edges(*pending, max_distance, n_pivots), ["area", "neighbour"]
        )

    cells = _partition_into_cells(
        distinct.select("fingerprint"), max_distance + 1, max_cell
    )
    cells = cells.repartition(task_count(spark), "cell").sortWithinPartitions("cell")
    edges = cells.mapInArrow(generate_edges, "area long, neighbour long")
    components = connected_components(
        edges, min_blocks=core_count(spark)
    ).withColumnRenamed("area", "fingerprint")
    members = distinct.join(components, "fingerprint", "left")
    members = materialize_as_table(
        members.select("*", F.coalesce("component", "fingerprint").alias("group"))
    )
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = salted_join(
        members.select("fingerprint", "group"), component_ids, "group", "fingerprint"
    )
    labelled = salted_join(fingerprints, component_lookup, "fingerprint", "doc_id")
    return labelled.select(
        *fingerprints.columns, "component_id", *["group"] * keep_group
    )


def _partition_into_cells(
    fingerprints: DataFrame, n_parts: int, max_cell: int
) -> DataFrame:
    """Bucket fingerprints into bounded-size cells so that any two differing in fewer than ``n_parts`` bits share one.

    By the pigeonhole principle, such a pair agrees on at least one of ``n_parts`` disjoint bit masks. The same holds
    for the bits that still vary within an oversized cell, so it is split repeatedly until it is small enough.
    """

    def split_cells(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select("cell", "fingerprint", F.explode(masks).alias("mask"))
        return exploded.selectExpr(
            "xxhash64(cell, mask, fingerprint & mask) AS cell", "fingerprint"
        )

    def build_masks(varying_col: str) -> Column:
        bits_sql = f"filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> bit & {varying_col} != 0)"
        mask_sql = f"aggregate(filter({bits_sql}, (bit, i) -> i % {n_parts} = part), 0L, (mask, bit) -> mask | bit)"
        return F.expr(f"transform(sequence(0, {n_parts - 1}), part -> {mask_sql})")

    initial_masks = [
        sum(1 << bit for bit in range(part, 64, n_parts)) for part in range(n_parts)
    ]
    initial_masks = F.lit(np.array(initial_masks, np.uint64).view(np.int64).tolist())
    finished = []
    cells = split_cells(fingerprints.withColumn("cell", F.lit(0)), initial_masks)
    while True:
        cell_stats = cells.groupBy("cell").agg(
            F.count("*").alias("size"),
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying"),
        )
        oversized = materialize(
            cell_stats.where(F.col("size") > max_cell).select(
                "cell", build_masks("varying").alias("masks")
            )
        )
        if not oversized.count():
            return union_all([*finished, cells])
        cells_with_masks = materialize_as_table(
            salted_join(cells, oversized, "cell", "fingerprint")
        )
        finished.append(cells_with_masks.where("masks IS NULL").drop("masks"))
        cells = split_cells(cells_with_masks, F.col("masks"))
