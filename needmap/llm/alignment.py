"""Align the tokens of two tokenizers, as required for cross-tokenizer distillation, and count the aligned pairs.

A text is split into *groups* at the byte offsets where both tokenizers have a token boundary. The two tokens that end
at such an offset form a *link*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.functions.nested import record
from needmap.llm.execution import (
    BatchFunction,
    limit_arrow_batch_size,
    require,
    with_batch_columns,
)
from needmap.llm.kernels.arrays import binary_array, lengths_to_offsets, merge_counts
from needmap.llm.kernels.links import Aligner
from needmap.llm.kernels.perfect_hash import PerfectHash
from needmap.llm.tokenizer_pair import TokenizerPair, space_prefixed_text
from needmap.session import materialize_as_table

COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@dataclass(frozen=True)
class PairCounts:
    """Link counts per token id pair, stored as a dense vector indexed by a minimal perfect hash of the pairs."""

    pairs: PerfectHash
    counts: np.ndarray

    @property
    def is_best(self) -> np.ndarray:
        """Boolean mask of the pairs with the highest count for their ``id_b``, including ties."""
        ids_b = self.pairs.keys & 0xFFFFFFFF
        max_counts = np.zeros(ids_b.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, ids_b, self.counts)
        return self.counts == max_counts[ids_b]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the mapping between the vocabularies, with ``id_a``, ``id_b``, ``count`` and ``is_best`` per pair."""
        ids_a, ids_b = np.divmod(self.pairs.keys, 1 << 32)
        columns = {
            "id_a": ids_a,
            "id_b": ids_b,
            "count": self.counts,
            "is_best": self.is_best,
        }
        return spark.createDataFrame(pa.table(columns))


def count_pairs(
    docs: DataFrame, tokenizers: TokenizerPair, *, fan_in: int = 16
) -> PairCounts:
    """Count links by token id pair across all rows, including duplicates, without shuffling text or tokens.

    Each task materializes partial counts for its distinct pairs. After a perfect hash is built over all pairs in the
    corpus, the partial counts are converted to dense vectors and tree-aggregated ``fan_in`` at a time, so frequent
    pairs cause no skew. When two tokens end at the same offset, one is a suffix of the other. The number of pairs
    collected and broadcast is therefore at most twice the total byte length of both vocabularies (about a million),
    regardless of corpus size.
    """
    require(fan_in > 1, "fan_in must be at least 2")
    spark = docs.sparkSession
    load_encoders = tokenizers.shared(spark)

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aligner, pair_counts = None, merge_counts([])
        for batch in batches:
            aligner = aligner or Aligner(load_encoders())
            pair_counts = merge_counts(
                [
                    pair_counts,
                    *(
                        np.unique_counts(links.pairs)
                        for links in aligner(batch.column(0))
                    ),
                ]
            )
        yield pa.record_batch(list(pair_counts), ["pair", "count"])

    limit_arrow_batch_size(spark)
    partial_counts = materialize_as_table(
        docs.select(space_prefixed_text().alias("text")).mapInArrow(
            count_partition_pairs, "pair long, count long"
        )
    )
    pairs = PerfectHash(
        partial_counts.select("pair").distinct().toArrow()["pair"].to_numpy()
    )
    pairs_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(pairs))
    n_pairs = len(pairs)

    def to_dense_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_slots = cloudpickle.loads(pairs_broadcast.value).slots
        vector = np.zeros(n_pairs, np.int64)
        for batch in batches:
            np.add.at(
                vector,
                lookup_slots(batch["pair"].to_numpy()),
                batch["count"].to_numpy(),
            )
        yield pa.record_batch({"vector": [vector.tobytes()]})

    vectors = partial_counts.mapInArrow(to_dense_vector, "vector binary")
    return PairCounts(
        pairs,
        _tree_sum(vectors, partial_counts.rdd.getNumPartitions(), n_pairs, fan_in),
    )


def with_alignment(
    docs: DataFrame, tokenizers: TokenizerPair, counts: PairCounts
) -> DataFrame:
    """Recompute each text's alignment without a shuffle and look up its links in ``counts``.

    Adds ``groups``, the token ids formatted as ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``count_sum``, the sum of the links' counts; and ``n_best``, the number of links whose pair is the most frequent for
    its ``id_b``, including ties. A pair missing from ``counts`` has a count of 0 and is never the best.

    A text gets zero counts and no groups if it is null or empty, or if either tokenizer fails to round-trip its bytes,
    as with U+2581. Duplicate rows get the same result. Very long texts are aligned in chunks split at word boundaries,
    but their ids and ``groups`` are held fully in memory, which takes about 15 times the text size.
    """
    spark = docs.sparkSession
    load_encoders = tokenizers.shared(spark)
    counts_broadcast = spark.sparkContext.broadcast(
        cloudpickle.dumps(
            (
                counts.pairs,
                np.append(counts.is_best, False),
                np.append(counts.counts, 0),
            )
        )
    )

    def make_batch_fn() -> BatchFunction:
        aligner, (pairs, *slot_values) = Aligner(load_encoders()), cloudpickle.loads(
            counts_broadcast.value
        )

        def align_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            totals = np.zeros((len(texts), 7), np.int64)
            serialized = []
            for links in aligner(texts):
                slots, offsets, (data, n_bytes) = (
                    pairs.slots(links.pairs),
                    links.offsets,
                    aligner.written(links),
                )
                n_links = np.diff(offsets)
                sums = (
                    np.diff(lengths_to_offsets(values[slots])[offsets])
                    for values in slot_values
                )
                chunk_totals = np.column_stack(
                    [links.a.counts, links.b.counts, n_links, n_links, *sums, n_bytes]
                )
                np.add.at(totals, links.owner, chunk_totals)
                serialized.append(data)
            serialized = binary_array(
                np.concatenate(serialized), lengths_to_offsets(totals[:, -1])
            )
            return [
                *totals.T[:-1],
                pc.ascii_rtrim(serialized.view(pa.large_string()), ";"),
            ]

        return align_batch

    schema = ", ".join([*(f"{name} long" for name in COUNT_COLUMNS), "groups string"])
    return with_batch_columns(docs, space_prefixed_text(), schema, make_batch_fn)


def parse_groups(groups: Column | str) -> Column:
    """Parse ``groups`` into an array of structs holding each group's token ids in fields ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return record(a=a, b=b)

    return F.transform(F.regexp_extract_all(groups, F.lit("[^;]+"), 0), parse_group)


def _tree_sum(
    vectors: DataFrame, n_partitions: int, vector_size: int, fan_in: int
) -> np.ndarray:
    """Tree-aggregate one packed ``vector`` per partition into their sum.

    Each task reads at most ``fan_in`` vectors, and only the final vector is collected to the driver.
    """

    def sum_vectors(packed_vectors: Iterator[pa.Scalar]) -> np.ndarray:
        return sum(
            (np.frombuffer(vector.as_buffer(), np.int64) for vector in packed_vectors),
            np.zeros(vector_size, np.int64),
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "vector": [
                    sum_vectors(
                        vector for batch in batches for vector in batch["vector"]
                    ).tobytes()
                ]
            }
        )

    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / fan_in)
        keyed_vectors = vectors.withColumn(
            "parent", F.spark_partition_id() % n_partitions
        )
        vectors = keyed_vectors.repartitionById(n_partitions, "parent").mapInArrow(
            sum_partition, "vector binary"
        )
    return sum_vectors(vectors.toArrow()["vector"])
