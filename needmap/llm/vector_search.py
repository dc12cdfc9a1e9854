"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from needmap.llm.execution import (
    BatchFunction,
    limit_arrow_batch_size,
    require,
    with_batch_columns,
)
from needmap.llm.kernels import multi_index
from needmap.llm.kernels.arrays import runs
from needmap.llm.kernels.multi_index import normalise_embeddings
from needmap.operators.frames import salted_join, union_all
from needmap.session import (
    core_count,
    create_local_df,
    materialize_as_table,
    task_count,
)

ENTRIES_PER_CELL = 8
MAX_CENTROIDS = 1024
SHARD_BYTES = 32 << 20

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: distinct vectors, their source rows, one codebook per vector half, and cell sizes.

    ``entries`` has one row per distinct vector, with its ``embedding``, ``cell`` and smallest ``vec_id``. ``members``
    maps every ``vec_id`` to a hash ``key`` shared by duplicate vectors.
    """

    entries: DataFrame
    members: DataFrame
    codebooks: tuple[np.ndarray, ...]
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return sum(centroids.shape[1] for centroids in self.codebooks)

    @property
    def n_entries(self) -> int:
        return int(self.sizes.sum())


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, k: int, recall: float = 0.97
) -> DataFrame:
    """Index ``vectors`` and search them for ``queries``, using enough candidates to reach the target ``recall``.

    Cosine similarity requires equal dimensions, so each query dimension is indexed and searched separately.
    """
    results = [create_local_df(vectors.sparkSession, [], RESULT_SCHEMA)]
    for dimension in _count_by_dimension(queries):
        vectors_df, queries_df = (
            df.where(F.size("embedding") == dimension) for df in (vectors, queries)
        )
        index = build_index(vectors_df)
        results.append(
            search(
                index,
                queries_df,
                k=k,
                candidates=estimate_candidates_for_recall(index, k=k, recall=recall),
            )
        )
    return union_all(results)


def build_index(
    vectors: DataFrame, *, max_sample: int = 20_000, max_centroids: int = MAX_CENTROIDS
) -> MultiIndex:
    """Build an index over ``vec_id`` and ``embedding``, fitting centroids on at most ``max_sample`` vectors.

    Beyond that sample, only the centroids and up to ``max_centroids ** 2`` cell sizes are collected or broadcast. Rows
    are dropped if their id is null, or their vector is null, zero, or has a null or non-finite component. For duplicate
    ids the greatest vector is kept. Other columns are ignored. Mixed dimensions raise an error listing their row counts.
    """
    require(
        max_sample > 0 and max_centroids > 0,
        "max_sample and max_centroids must be positive",
    )
    dimension_counts = _count_by_dimension(vectors)
    require(
        len(dimension_counts) < 2,
        f"an index holds vectors of one length, but the rows by length are {dimension_counts}",
    )
    dimensions = max(dimension_counts, default=0)
    keyed_df = _with_vector_key(vectors)
    members = materialize_as_table(keyed_df.drop("embedding"))
    distinct_df = materialize_as_table(_deduplicate_vectors(keyed_df).drop("key"))
    if not (n_distinct := distinct_df.count()):
        return MultiIndex(
            distinct_df.withColumn("cell", F.lit(0)), members, (), np.zeros(0, np.int64)
        )
    sample = normalise_embeddings(
        distinct_df.orderBy(F.xxhash64("vec_id"))
        .limit(max_sample)
        .toArrow()["embedding"],
        dimensions,
    )
    n_centroids = min(
        max_centroids, math.ceil(math.sqrt(n_distinct / ENTRIES_PER_CELL))
    )
    codebooks = tuple(
        multi_index.fit_codebook(half, n_centroids)
        for half in multi_index.split_halves(sample)
    )
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def assign_batch_cells(batch: pa.Array) -> list[np.ndarray]:
        return [
            multi_index.assign_cells(
                normalise_embeddings(batch, dimensions), codebooks_bc.value
            )
        ]

    entries = materialize_as_table(
        with_batch_columns(
            distinct_df, F.col("embedding"), "cell int", lambda: assign_batch_cells
        )
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(math.prod(map(len, codebooks)), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, members, codebooks, cell_sizes)


def search(
    index: MultiIndex, queries: DataFrame, *, k: int, candidates: int
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query probes cells in order of distance until they hold ``candidates`` entries, which are then reranked by exact
    cosine similarity in double precision. Ties go to the smaller id, and the row with the query's own id is excluded.
    Duplicate vectors are searched and scored once and share the result. Queries are cleaned as in ``build_index`` and
    must match the index dimension. The result is empty if the index is empty or there are no queries.
    """
    require(k > 0 and candidates > 0, "k and candidates must be positive")
    if not index.n_entries:
        return create_local_df(queries.sparkSession, [], RESULT_SCHEMA)
    dimension_counts = _count_by_dimension(queries)
    require(
        dimension_counts.keys() <= {index.dimensions},
        f"the index has length {index.dimensions}, the queries {dimension_counts}",
    )
    # Fetch one extra neighbour to allow for the self-match. At most that many duplicates of a vector can be ranked.
    keyed_queries = materialize_as_table(_with_vector_key(queries))
    fetch_k = k + 1
    matches = materialize_as_table(
        _search_nearest_entries(
            index,
            _deduplicate_vectors(keyed_queries),
            fetch_k,
            max(candidates, fetch_k),
        )
    )
    duplicates = _top_k_per_group(
        index.members, "key", [F.col("vec_id")], fetch_k
    ).groupBy("key")
    duplicates = duplicates.agg(
        F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("copies")
    ).drop("key")
    matches = salted_join(
        matches, duplicates.where(F.size("copies") > 1), "vec_id", "key"
    )
    matches = matches.withColumn(
        "vec_id", F.explode(F.coalesce("copies", F.array("vec_id")))
    )
    nearest_df = matches.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(-score, vec_id, score))) AS nearest")
    )

    query_keys = keyed_queries.select(F.col("vec_id").alias("query_id"), "key")
    top_k_excluding_self = F.slice(
        F.filter("nearest", lambda row: row["vec_id"] != F.col("query_id")), 1, k
    )
    ranked_df = salted_join(query_keys, nearest_df, "key", "query_id", "inner").select(
        "query_id", F.posexplode(top_k_excluding_self)
    )
    return ranked_df.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "col.score"
    )


def estimate_candidates_for_recall(
    index: MultiIndex, *, k: int, recall: float = 0.97, max_trials: int = 300
) -> int:
    """Estimate how many candidates ``search`` must rerank to reach the target ``recall`` at ``k``.

    Up to ``max_trials`` sampled entries are compared with all entries by brute force to get the ground truth. The
    estimate is the ``recall`` quantile of the probe depths at which the index reaches the true neighbours.
    """
    require(
        0 < recall <= 1 and k > 0 and max_trials > 0,
        "recall must be in (0, 1], and k and max_trials positive",
    )
    if index.n_entries < 2:
        return 1
    dimensions = index.dimensions
    sample = (
        index.entries.orderBy(F.xxhash64(F.lit("trial"), "vec_id"))
        .limit(max_trials)
        .toArrow()
    )
    trial_queries = dict(
        zip(
            sample["vec_id"].to_pylist(),
            normalise_embeddings(sample["embedding"], dimensions),
        )
    )
    context_bc = index.entries.sparkSession.sparkContext.broadcast(
        (trial_queries, index.codebooks, index.sizes)
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, queries = map(np.array, zip(*context_bc.value[0].items()))
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            cells = batch["cell"].to_numpy()
            unit_vectors = normalise_embeddings(batch["embedding"], dimensions)
            for block in multi_index.split_query_blocks(len(queries)):
                query_idx, row_idx, scores = multi_index.best(
                    ids, unit_vectors, queries[block], k + 1
                )
                matched_query_ids = query_ids[block[query_idx]]
                yield pa.record_batch(
                    {
                        "query_id": matched_query_ids,
                        "vec_id": ids[row_idx],
                        "score": scores,
                        "cell": cells[row_idx],
                    }
                )

    def compute_probe_depths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_vectors, codebooks, cell_sizes = context_bc.value
        for row in (row for batch in batches for row in batch.to_pylist()):
            n_scanned, depths = 0, []
            for cell, _ in multi_index.cells_by_distance(
                query_vectors[row["query_id"]], codebooks
            ):
                depths += [n_scanned + 1] * row["cells"].count(cell)
                if len(depths) == len(row["cells"]):
                    break
                n_scanned += cell_sizes[cell]
            yield pa.record_batch({"depth": pa.array(depths, pa.int64())})

    scored_df = index.entries.mapInArrow(
        brute_force_search, "query_id long, vec_id long, score double, cell int"
    )
    ground_truth = _top_k_per_group(
        scored_df.where("vec_id != query_id"), "query_id", _similarity_order(), k
    )
    depths_df = (
        ground_truth.groupBy("query_id")
        .agg(F.collect_list("cell").alias("cells"))
        .mapInArrow(compute_probe_depths, "depth long")
    )
    return int(
        np.quantile(depths_df.toArrow()["depth"].to_numpy(), recall, method="higher")
    )


def _search_nearest_entries(
    index: MultiIndex, queries: DataFrame, k: int, candidates: int
) -> DataFrame:
    """Return ``key``, ``vec_id`` and ``score`` of the top ``k`` entries for each distinct query.

    Neighbouring cells share a shard of bounded size, and an oversized cell is split across shards by id. A query is
    routed only to the shards of the cells it probes, and carries its probe radius instead of a list of those cells.
    """
    spark = queries.sparkSession
    dimensions = index.dimensions
    limit_arrow_batch_size(spark)
    # For low-dimensional vectors, memory is dominated by their dot products with a block of queries.
    entry_bytes = 8 * max(dimensions, multi_index.QUERIES_AT_ONCE)
    shard_size = min(
        SHARD_BYTES // entry_bytes + 1, math.ceil(index.n_entries / core_count(spark))
    )
    shard_layout = multi_index.ShardMap(index.codebooks, index.sizes, shard_size)
    codebooks_bc, shard_layout_bc = map(
        spark.sparkContext.broadcast, (index.codebooks, cloudpickle.dumps(shard_layout))
    )

    def make_shard_assigner() -> BatchFunction:
        assign_shards = cloudpickle.loads(shard_layout_bc.value).of_entries
        return lambda entries: [
            assign_shards(*(column.to_numpy() for column in entries.flatten()))
        ]

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_map = cloudpickle.loads(shard_layout_bc.value)
        cell_sizes = shard_map.sizes.tolist()

        def find_target_shards(unit_vector: np.ndarray) -> tuple[np.ndarray, float]:
            cells, radius = multi_index.probe_cells(
                unit_vector, codebooks_bc.value, cell_sizes, candidates
            )
            return shard_map.of_cells(cells), radius

        for block in (
            batch.take(rows)
            for batch in batches
            for rows in multi_index.split_query_blocks(len(batch))
        ):
            shard_ids, radii = zip(
                *map(
                    find_target_shards,
                    normalise_embeddings(block["embedding"], dimensions),
                )
            )
            repeat_idx = np.arange(len(block)).repeat(list(map(len, shard_ids)))
            replicated = block.append_column("reach", pa.array(radii)).take(repeat_idx)
            yield replicated.append_column(
                "shard", pa.array(np.concatenate(shard_ids), pa.int32())
            )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(*run)
            for batch in batches
            for run in zip(*runs(batch["asks"].to_numpy()))
        )
        shard = None
        for is_query, group in groupby(chunks, lambda chunk: chunk["asks"][0].as_py()):
            if not is_query:
                shard = multi_index.Shard(
                    pa.Table.from_batches(group), codebooks_bc.value, dimensions
                )
            elif shard:
                yield from (shard.nearest(chunk, k) for chunk in group)

    sharded_entries = with_batch_columns(
        index.entries,
        F.struct("cell", F.xxhash64("vec_id")),
        "shard int",
        make_shard_assigner,
    )
    partitioned_queries = queries.select("key", "embedding").repartition(
        task_count(spark), F.xxhash64("key")
    )
    routed_queries = partitioned_queries.mapInArrow(
        route_queries, f"{partitioned_queries.schema.toDDL()}, reach double, shard int"
    )
    combined_df = union_all(
        [
            sharded_entries.withColumn("asks", F.lit(0)),
            routed_queries.withColumn("asks", F.lit(1)),
        ]
    )
    shards_df = combined_df.repartitionById(
        shard_layout.count, "shard"
    ).sortWithinPartitions("asks")
    return _top_k_per_group(
        shards_df.mapInArrow(rerank, "key binary, vec_id long, score double"),
        "key",
        _similarity_order(),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero vector. Float vectors are not widened until a task uses them."""
    embedding_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type)
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count the valid rows for each embedding dimension."""
    return dict(
        sorted(
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding"))
            .count()
            .collect()
        )
    )


def _with_vector_key(vectors: DataFrame) -> DataFrame:
    """Keep one valid vector per id and add its 128-bit hash as ``key``. Vectors are shuffled only if an id repeats."""
    valid_df = _filter_valid_vectors(vectors)
    n_rows, n_ids = vectors.agg(
        F.count("vec_id"), F.count_distinct(F.col("vec_id").cast("long"))
    ).first()
    if n_ids < n_rows:
        valid_df = valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "embedding")), 16, "0")
        for seed in range(2)
    )
    return valid_df.withColumn("key", F.unhex(F.concat(*hashes)))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    return df.groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding")
    )


def _similarity_order() -> list[Column]:
    return [F.desc("score"), F.asc("vec_id")]


def _top_k_per_group(
    df: DataFrame, group_col: str, order_by: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k).drop("place")
