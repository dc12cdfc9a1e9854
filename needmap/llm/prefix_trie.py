"""Build a prefix trie over conversation turns to find shared prefixes and estimate prefix cache savings.

Conversations are sorted by their turn keys and split into shards of bounded size, so a common prefix or a heavily
duplicated conversation spans several shards instead of causing skew. Each shard builds its trie from bitmaps. All of
its nodes are then final, except the few on its two boundaries, which are merged with the matching partial nodes in
neighbouring shards.

Long conversations are split into sections, which are sharded independently. Sections that share the same preceding
turns form one trie, whose root is also a leaf of the preceding trie. These section boundary nodes are merged in the
same way as shard boundary nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needmap.llm.execution import limit_arrow_batch_size, require
from needmap.llm.kernels.arrays import slice_by_size
from needmap.llm.kernels.bitmap_trie import Section, build_shard_nodes
from needmap.llm.turn_sections import SECTION_KEY, split_conversations
from needmap.operators.frames import salted_join, union_all
from needmap.session import materialize_as_table, task_count

# Turn budget per conversation in a shard. A shard holds fewer conversations when they exceed it.
TURNS_PER_SHARD_SLOT = 64

ADDITIVE_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_KEY = ["conv_id", "depth"]
NODE_COLUMNS = [*NODE_KEY, "parent_conv_id", *ADDITIVE_COLUMNS, "n_words"]
_SUBTREE_COLUMNS = ["leaves_below", "saved_below"]
_SHARD_SCHEMA = (
    f"{' long, '.join(NODE_COLUMNS)} long, ends array<long>, node binary, parent binary"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as complete nodes within one shard, plus partial nodes on shard or section boundaries.

    A node is identified by its ``depth`` and ``conv_id``, the smallest id among the conversations with that prefix.
    """

    inner: DataFrame
    edge_parts: DataFrame

    def nodes(self, *, checksums: bool = False) -> DataFrame:
        """Return one row per node, including the root at depth 0.

        Each row has ``parent_conv_id``, ``n_convs`` (conversations with this prefix), ``n_children`` and ``n_words``
        (words in its last turn). ``n_leaves`` and ``saved_tokens`` are subtree totals, where ``saved_tokens`` counts
        the words of all but one conversation at each node. ``checksums`` adds ``ends_sha256``, the SHA-256 of the
        node's ``ends`` as comma-separated decimals.
        """
        inner = self.inner.withColumn("ends_sha256", F.sha2(_serialise_ends(), 256))
        agg_exprs = (
            (F.sum if name in ADDITIVE_COLUMNS else F.min)(name).alias(name)
            for name in NODE_COLUMNS[len(NODE_KEY) :]
        )
        boundary_nodes = self.edge_parts.groupBy(NODE_KEY).agg(*agg_exprs)
        if checksums:
            digests = _compute_streaming_checksums(
                self.edge_parts.where("size(ends) > 0")
            )
            boundary_nodes = boundary_nodes.join(digests, NODE_KEY, "left").fillna(
                hashlib.sha256().hexdigest(), "ends_sha256"
            )
        return union_all(
            df.select(*NODE_COLUMNS, *["ends_sha256"] * checksums)
            for df in (inner, boundary_nodes)
        )

    def ends(self) -> DataFrame:
        """Return each conversation id as ``member``, with the ``conv_id`` and ``depth`` of its terminal node."""
        all_nodes = union_all(
            df.select("conv_id", "depth", "ends")
            for df in (self.inner, self.edge_parts)
        )
        return all_nodes.select("conv_id", "depth", F.explode("ends").alias("member"))


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    shard_size: int = 1024,
    section_turns: int = 1024,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` can supply additional ids that have no turns.

    Each shard holds at most ``shard_size`` conversations and maps every (position, turn) pair to a bitset of the
    conversations containing it. A depth-first traversal intersects a node's bitset with these to find its children,
    their sizes and the conversations that end at the node.

    Turns are ordered by ``turn`` (nulls first), then by role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty. Rows with a null ``conv_id`` and other columns are ignored, and an input with no
    conversations produces no nodes. Turns are compared by 128 bits of their SHA-256 and text is shuffled only to break
    ties, so a very long text costs only its scan.

    At most ``section_turns`` turns of a conversation are held in memory at once, so a single conversation can make up
    most of the table. Sections after the first are traversed twice regardless of how many there are, and only a few
    aggregates per section are shuffled to a single task.
    """
    require(
        shard_size > 0 and section_turns > 0,
        "shard_size and section_turns must be positive",
    )
    short_convs, long_conv_sections = split_conversations(
        turns, conversations, section_turns
    )
    if long_conv_sections is None:
        return _build_section_tries(_with_zero_subtree_totals(short_convs), shard_size)
    sections = union_all(
        [
            _with_zero_subtree_totals(short_convs),
            _with_subtree_totals(long_conv_sections, shard_size, section_turns),
        ]
    )
    return _merge_section_tries(
        _build_section_tries(sections, shard_size), section_turns
    )


def _build_section_tries(sections: DataFrame, shard_size: int) -> PrefixTrie:
    """Build one trie per distinct ``stem`` in ``sections``. Every root has a null ``parent_conv_id``."""
    spark = sections.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_sizes = np.maximum(
                batch["words"].value_lengths(), TURNS_PER_SHARD_SLOT
            )
            for shard in (
                batch[block].to_pydict()
                for block in slice_by_size(
                    slot_sizes, shard_size * TURNS_PER_SHARD_SLOT
                )
            ):
                nodes = build_shard_nodes(
                    list(map(Section, *(shard[field] for field in Section._fields)))
                )
                shard_ids = pa.repeat(shard["place"][0], len(nodes))
                yield pa.RecordBatch.from_pylist(nodes, schema).append_column(
                    "shard", shard_ids
                )

    limit_arrow_batch_size(spark)
    sort_keys = ["stem", "path", "conv_id"]
    ordered = sections.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(sort_keys)
    numbered = ordered.withColumn("place", F.monotonically_increasing_id())
    nodes = materialize_as_table(
        numbered.mapInArrow(build_shards, f"{_SHARD_SCHEMA}, shard long")
    )
    edge_parts = materialize_as_table(
        _reconcile_boundary_nodes(nodes.where("node IS NOT NULL"))
    )
    parents = edge_parts.selectExpr(
        "shard", "node AS parent", "conv_id AS parent_conv_id"
    )

    def resolve_parent_ids(df: DataFrame) -> DataFrame:
        return df.drop("parent_conv_id").join(parents, ["shard", "parent"], "left")

    inner = nodes.where("node IS NULL")
    inner = inner.where("parent IS NULL").unionByName(
        resolve_parent_ids(inner.where("parent IS NOT NULL"))
    )
    return PrefixTrie(inner, resolve_parent_ids(edge_parts))


def _with_zero_subtree_totals(sections: DataFrame) -> DataFrame:
    return sections.withColumns(dict.fromkeys(_SUBTREE_COLUMNS, F.lit(0).cast("long")))


def _with_subtree_totals(
    sections: DataFrame, shard_size: int, section_turns: int
) -> DataFrame:
    """Add to each section the leaf and saved-token totals of later tries whose smallest ``conv_id`` is its own.

    This attributes every descendant trie of a node to exactly one of the node's conversations, regardless of depth.
    """
    later_tries = _build_section_tries(
        _with_zero_subtree_totals(sections.where("start > 0")), shard_size
    )
    is_root = F.isnull("parent_conv_id")
    roots = PrefixTrie(
        later_tries.inner.where(is_root), later_tries.edge_parts.where(is_root)
    ).nodes()
    increments = roots.selectExpr(
        "conv_id",
        f"depth - {section_turns} AS start",
        "n_leaves - 1 AS leaves_below",
        "saved_tokens AS saved_below",
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    section_increments = (
        sections.select(SECTION_KEY)
        .join(increments, SECTION_KEY, "left")
        .fillna(0, _SUBTREE_COLUMNS)
    )
    totals = section_increments.withColumns(
        {name: F.sum(name).over(reverse_window) for name in _SUBTREE_COLUMNS}
    )
    return sections.join(materialize_as_table(totals), SECTION_KEY)


def _merge_section_tries(tries: PrefixTrie, section_turns: int) -> PrefixTrie:
    """Merge the section tries at their boundary nodes.

    Each boundary node takes its children and ``ends`` from the child trie and its other values from the parent trie.
    """
    is_section_boundary = (F.col("depth") > 0) & (F.col("depth") % section_turns == 0)
    is_root = F.isnull("parent_conv_id")
    parent_trie_columns = ["n_convs", "n_leaves", "saved_tokens", "n_words"]
    masked_columns = {
        name: F.when(~(is_section_boundary & is_root), F.col(name))
        for name in parent_trie_columns
    }
    masked_columns["ends"] = F.when(
        is_section_boundary & ~is_root, F.array()
    ).otherwise(F.col("ends"))
    partial_nodes = union_all(
        [tries.edge_parts, tries.inner.where(is_section_boundary)]
    )
    return PrefixTrie(
        tries.inner.where(~is_section_boundary),
        materialize_as_table(partial_nodes.withColumns(masked_columns)),
    )


def _reconcile_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Give all parts of a shard boundary node the same ``conv_id`` and adjust their counts so they can be summed.

    A node that continues in the next shard counts as a child or leaf only in that shard, and all of its words in the
    current shard count as saved. These nodes form a single path from the shard's root, so a running sum from the
    deepest one propagates the adjustments to their ancestors.
    """
    node_summary = partial_nodes.groupBy("node").agg(
        F.min("conv_id").alias("first_id"), F.max("shard").alias("last_shard")
    )
    partial_nodes = salted_join(
        partial_nodes, node_summary, "node", "shard"
    ).withColumn("goes_on", F.expr("int(shard < last_shard)"))
    bottom_up_window = Window.partitionBy("shard", "goes_on").orderBy(F.desc("depth"))
    spans_next_shard = F.col("goes_on")
    adjusted_columns = {
        "conv_id": F.col("first_id"),
        "n_children": F.col("n_children")
        - F.lag("goes_on", 1, 0).over(bottom_up_window),
        "n_leaves": F.col("n_leaves")
        - spans_next_shard
        * F.count_if(F.col("n_children") == 0).over(bottom_up_window),
        "saved_tokens": F.col("saved_tokens")
        + spans_next_shard * F.sum("n_words").over(bottom_up_window),
    }
    return partial_nodes.withColumns(adjusted_columns).drop(
        "first_id", "last_shard", "goes_on"
    )


def _compute_streaming_checksums(partial_nodes: DataFrame) -> DataFrame:
    """Hash each boundary node's ``ends`` incrementally, without holding them all in memory.

    Parts are hashed in shard order, which is also the ascending order of their ``ends``.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), node_rows in groupby(rows, itemgetter(*NODE_KEY)):
            hasher = hashlib.sha256(next(node_rows)["listed"])
            for row in node_rows:
                hasher.update(b"," + row["listed"])
            yield pa.record_batch(
                {
                    "conv_id": [conv_id],
                    "depth": [depth],
                    "ends_sha256": [hasher.hexdigest()],
                }
            )

    serialised = partial_nodes.select(
        *NODE_KEY, "shard", _serialise_ends().alias("listed")
    )
    ordered = serialised.repartition(*NODE_KEY).sortWithinPartitions(*NODE_KEY, "shard")
    return ordered.mapInArrow(
        compute_digests, "conv_id long, depth long, ends_sha256 string"
    )


def _serialise_ends() -> Column:
    return F.array_join(F.col("ends").cast("array<string>"), ",").cast("binary")
