"""Split conversations into bounded-size sections of turn keys, so no task has to hold a long conversation in memory.

A section is keyed by ``conv_id`` and ``start``, the number of preceding turns. ``path`` holds its concatenated turn
keys, ``words`` the word count of each turn, and ``stem`` a prefix hash of all preceding turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from needmap.functions.nested import record
from needmap.llm.execution import text_or_empty
from needmap.llm.kernels.bitmap_trie import TURN_KEY_BYTES
from needmap.operators.frames import union_all
from needmap.session import materialize_as_table, task_count

SECTION_KEY = ["conv_id", "start"]


def split_conversations(
    turns: DataFrame, conversations: DataFrame | None, section_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the sections of short conversations and the sections of long ones (None if there are none).

    A conversation with fewer than ``section_turns`` turns is short and has a single section. Every section of a long
    conversation is full except the last, which may be empty.
    """
    rows = _with_turn_keys(turns)
    long_counts = materialize_as_table(
        rows.groupBy("conv_id").count().where(F.col("count") >= section_turns)
    )
    placeholders = (
        []
        if conversations is None
        else [conversations.select(F.col("conv_id").cast("long")).dropna()]
    )
    short_turns = union_all([rows, *placeholders])
    long_sections = None
    if not long_counts.isEmpty():
        short_turns = short_turns.join(long_counts, "conv_id", "left_anti")
        numbered = _with_turn_positions(rows.join(long_counts, "conv_id", "left_semi"))
        with_sentinels = union_all(
            [numbered, long_counts.withColumnRenamed("count", "position")]
        )
        with_starts = with_sentinels.withColumn(
            "start", F.col("position") - F.col("position") % section_turns
        )
        long_sections = _with_prefix_hashes(
            materialize_as_table(_aggregate_sections(with_starts)), section_turns
        )
    return (
        _aggregate_sections(
            short_turns.withColumn("start", F.lit(0).cast("long"))
        ).withColumn("stem", F.lit(b"")),
        long_sections,
    )


def _with_turn_keys(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and a ``turn`` struct that sorts in conversation order and holds ``key`` and ``words``."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role = text_or_empty("role")
    text = text_or_empty()
    rows = turns.select(
        conv_id, F.struct(conv_id, "turn").alias("slot"), "role", "text"
    ).dropna(subset="conv_id")
    ties = materialize_as_table(rows.groupBy("slot").count().where("count > 1"))
    rows = (
        rows.withColumn("count", F.lit(1))
        if ties.isEmpty()
        else rows.join(ties, "slot", "left")
    )
    hash_input = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn = record(
        number=F.col("slot.turn"),
        tie=F.when(F.col("count") > 1, record(role=role, text=text)),
        key=F.substring(F.sha2(hash_input, 256), 1, 2 * TURN_KEY_BYTES),
        words=F.length(F.regexp_replace(F.concat(text, F.lit(" .")), r"\s*+\S++", "."))
        - 1,
    )
    return rows.select("conv_id", turn.alias("turn"))


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position`` in its conversation.

    Range partitioning spreads a conversation across tasks, even if its rows are identical. Rows are numbered within
    each partition, then offset by the conversation's row count in earlier partitions. The generated ids are
    nondeterministic, so they are materialized before anything depends on them.
    """
    sort_cols = ["conv_id", "turn", "serial"]
    row_id = F.monotonically_increasing_id()
    with_ids = materialize_as_table(turns.withColumn("serial", row_id))
    ordered = with_ids.repartitionByRange(
        task_count(turns.sparkSession), *sort_cols
    ).sortWithinPartitions(sort_cols)
    indexed = materialize_as_table(
        ordered.withColumns({"serial": row_id, "run": F.spark_partition_id()})
    )
    partition_stats = indexed.groupBy("conv_id", "run").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("conv_id").orderBy("run"))
    offsets = partition_stats.select(
        "conv_id", "run", (cumulative_size - 1 - F.col("last")).alias("shift")
    )
    return indexed.join(offsets, ["conv_id", "run"]).selectExpr(
        "conv_id", "turn", "serial + shift AS position"
    )


def _aggregate_sections(turns: DataFrame) -> DataFrame:
    grouped = turns.groupBy(SECTION_KEY).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return grouped.select(
        *SECTION_KEY,
        F.unhex(F.array_join("turns.key", "")).alias("path"),
        "turns.words",
    )


def _with_prefix_hashes(sections: DataFrame, section_turns: int) -> DataFrame:
    """Add ``stem``, a hash of all preceding sections.

    It is derived from running sums of the four 64-bit chunks of the SHA-256 of each section's ``start`` and ``path``.
    """
    digest = F.sha2(F.concat_ws(":", "start", F.hex("path")), 256)
    full_sections = sections.where(F.size("words") == section_turns).select(
        *SECTION_KEY, digest.alias("digest")
    )
    chunks = (
        F.conv(F.substring("digest", pos, 16), 16, 10).cast("decimal(28)")
        for pos in range(1, 64, 16)
    )
    running_sums = (
        F.sum(chunk).over(Window.partitionBy("conv_id").orderBy("start"))
        for chunk in chunks
    )
    prefix_hash = F.unhex(F.sha2(F.concat_ws(":", *running_sums), 256))
    prefix_hashes = full_sections.select(
        *SECTION_KEY, prefix_hash.alias("stem")
    ).withColumn("start", F.col("start") + section_turns)
    joined = sections.join(prefix_hashes, SECTION_KEY, "left")
    return materialize_as_table(
        joined.withColumn("stem", F.coalesce("stem", F.lit(b"")))
    )
