"""Test the inverted multi-index against brute-force nearest neighbour search."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from needmap.errors import SpecificationError
from needmap.llm import jobs, vector_search
from needmap.llm.kernels import multi_index
from needmap.session import create_local_df
from tests.support import assert_same_rows, read_input_rows, records

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-math.fsum(unit * unit_vectors[query_id]), vec_id)
            for vec_id, unit in unit_vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_cosine)
            for rank, (neg_cosine, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_cells_are_visited_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = (rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    vector = rng.normal(size=5)
    distances = [
        np.sum((np.append(left, right) - vector) ** 2)
        for left in codebooks[0]
        for right in codebooks[1]
    ]
    cells, cell_distances = zip(*multi_index.cells_by_distance(vector, codebooks))
    assert list(cells) == np.argsort(
        distances
    ).tolist() and cell_distances == pytest.approx(sorted(distances))
    assert multi_index.assign_cells(vector[None], codebooks) == [np.argmin(distances)]


def test_exhaustive_search_is_exact_with_duplicates_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(150, 5)).tolist()))
    vectors |= dict.fromkeys(range(150, 230), vectors[7]) | {
        300: [1e200, 0, 0, 0, 2e200],
        301: [1e-200, 0, 0, 0, 0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1, None, 1, 1, 1],
        [1, math.nan, 1, 1, 1],
        [math.inf] * 5,
        [0, 0],
    ]
    rows = [
        *vectors.items(),
        (3, vectors[3]),
        (None, vectors[4]),
        *enumerate(invalid_vectors, 400),
    ]
    df = create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["cell", "unit", "score", "rank"], F.lit("x"))
    )
    index = vector_search.build_index(df, max_sample=100)
    assert index.members.count() == len(vectors) and index.n_entries == len(
        set(map(tuple, vectors.values()))
    )
    assert_same_rows(
        vector_search.search(index, df, k=3, candidates=1000),
        brute_force_knn(vectors, vectors, 3),
    )


def test_mixed_dimensions_are_searched_separately_and_rejected_by_build_index(spark):
    rng = np.random.default_rng(7)
    vectors_4d = dict(enumerate(rng.normal(size=(30, 4)).tolist()))
    vectors_2d = dict(enumerate(rng.normal(size=(5, 2)).tolist(), 100))
    df = create_local_df(spark, [*vectors_4d.items(), *vectors_2d.items()], SCHEMA)
    expected = brute_force_knn(vectors_4d, vectors_4d, 3) + brute_force_knn(
        vectors_2d, vectors_2d, 3
    )
    assert_same_rows(
        vector_search.find_nearest_neighbours(df, df, k=3, recall=1), expected
    )
    with pytest.raises(SpecificationError, match="{2: 5, 4: 30}"):
        vector_search.build_index(df)


def test_shard_size_is_bounded_and_queries_probe_few_shards():
    rng = np.random.default_rng(8)
    points = rng.normal(size=(12, 8))[rng.integers(12, size=6000)] + rng.normal(
        0, 0.15, (6000, 8)
    )
    unit_vectors = multi_index.normalise_embeddings(pa.array(points.tolist()), 8)
    codebooks = [
        multi_index.fit_codebook(half, 48)
        for half in multi_index.split_halves(unit_vectors)
    ]
    cells = multi_index.assign_cells(unit_vectors, codebooks)
    cells[:900] = cells[0]
    cell_sizes = np.bincount(cells, minlength=48 * 48)
    shard_map = multi_index.ShardMap(codebooks, cell_sizes, 300)
    shards = shard_map.of_entries(np.sort(cells), np.arange(6000))
    assert (
        set(shards) == set(range(shard_map.count))
        and np.bincount(shards).max() <= 300
        and shard_map.count < 40
    )

    probed_cells = [
        multi_index.probe_cells(unit, codebooks, cell_sizes, 200)[0]
        for unit in unit_vectors[-100:]
    ]
    assert all(
        set(shard_map.of_cells(query_cells))
        == set(shards[np.isin(np.sort(cells), query_cells)])
        for query_cells in probed_cells
    )
    assert (
        np.mean([len(shard_map.of_cells(query_cells)) for query_cells in probed_cells])
        < 3.5
    )


@pytest.mark.parametrize("budget", [1, 17, 120, 1000])
def test_shard_reranks_exactly_the_probed_cells(budget):
    embeddings = pa.array(
        np.random.default_rng(3).choice([-2.0, -1.0, 1.0, 2.0], (300, 6)).tolist()
    )
    unit_vectors = multi_index.normalise_embeddings(embeddings, 6)
    codebooks = [
        multi_index.fit_codebook(half, 9)
        for half in multi_index.split_halves(unit_vectors)
    ]
    cells = multi_index.assign_cells(unit_vectors, codebooks)
    shard = multi_index.Shard(
        pa.table({"vec_id": range(300), "embedding": embeddings, "cell": cells}),
        codebooks,
        6,
    )
    for row in range(0, 300, 10):
        probed_cells, probe_radius = multi_index.probe_cells(
            unit_vectors[row], codebooks, np.bincount(cells, minlength=81), budget
        )
        query = pa.record_batch(
            {
                "key": [b""],
                "embedding": embeddings[row : row + 1],
                "reach": [probe_radius],
            }
        )
        reranked_ids = sorted(shard.nearest(query, 300)["vec_id"].to_pylist())
        assert reranked_ids == np.flatnonzero(np.isin(cells, probed_cells)).tolist()
        assert (
            np.isin(cells, probed_cells[:-1]).sum()
            < min(budget, 300)
            <= len(reranked_ids)
        )


@pytest.mark.parametrize("n_entries, k", [(0, 3), (2, 3), (90, 1), (90, 4)])
def test_top_k_breaks_ties_by_id_and_excludes_masked_entries(monkeypatch, n_entries, k):
    monkeypatch.setattr(multi_index, "ROWS_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    unit_vectors, queries = (
        rng.choice([-0.5, 0.5], (count, 4)) for count in (n_entries, 20)
    )
    ids = rng.permutation(n_entries)
    allowed_mask = rng.random((20, n_entries)) < np.linspace(0, 1, 20)[:, None]
    expected = []
    for query_idx, cosines in enumerate(queries @ unit_vectors.T):
        rows = sorted(
            np.flatnonzero(allowed_mask[query_idx]),
            key=lambda row: (-cosines[row], ids[row]),
        )
        expected += [(query_idx, row, cosines[row]) for row in rows[:k]]
    assert (
        list(zip(*multi_index.best(ids, unit_vectors, queries, k, allowed_mask)))
        == expected
    )


def test_single_and_batched_queries_return_same_neighbours():
    rng = np.random.default_rng(6)
    embeddings = pa.array(rng.normal(size=(130, 6)).tolist())
    unit_vectors = multi_index.normalise_embeddings(embeddings, 6)
    codebooks = [
        multi_index.fit_codebook(half, 5)
        for half in multi_index.split_halves(unit_vectors)
    ]
    entries = pa.table(
        {
            "vec_id": range(130),
            "embedding": embeddings,
            "cell": multi_index.assign_cells(unit_vectors, codebooks),
        }
    )
    shard = multi_index.Shard(entries, codebooks, 6)
    queries = pa.record_batch(
        {
            "key": range(130),
            "embedding": embeddings,
            "reach": rng.uniform(-0.2, 1.5, 130),
        }
    )
    unbatched = pa.concat_batches(
        [shard.nearest(queries.slice(row, 1), 3) for row in range(130)]
    )
    assert (
        0 < len(unbatched) < 3 * 130
        and shard.nearest(queries, 3).sort_by("key") == unbatched
    )


def test_duplicate_vectors_share_one_entry_and_each_gets_neighbours(spark):
    points = np.random.default_rng(4).normal(size=(450, 8)).astype(np.float32)
    points[::3] = points[0]
    # The doubled vector is a separate entry with the same cosine similarities, so the ids of both must be interleaved.
    points[[1, 7, 400]] = 2 * points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_local_df(
        spark, vectors.items(), "vec_id long, embedding array<float>"
    ).repartition(5)
    index = vector_search.build_index(df)
    assert index.n_entries == 299
    queries_df = df.withColumn("embedding", F.col("embedding").cast("array<double>"))
    assert_same_rows(
        vector_search.search(index, queries_df, k=5, candidates=299),
        brute_force_knn(vectors, vectors, 5),
    )
    assert not vector_search.search(index, df.limit(0), k=5, candidates=10).count()


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16)).repeat(50, axis=0) + rng.normal(
        0, 0.2, (2000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    df = create_local_df(spark, vectors.items(), SCHEMA)
    index = vector_search.build_index(df)
    n_candidates = vector_search.estimate_candidates_for_recall(index, k=5)
    actual = vector_search.search(
        index, df.where("vec_id % 25 = 0"), k=5, candidates=n_candidates
    ).collect()
    assert (
        n_candidates < 200
        and recall(actual, brute_force_knn(vectors, range(0, 2000, 25), 5)) >= 0.9
    )


@pytest.mark.parametrize(
    "vectors", [{}, {0: [2.0]}, {0: [1.0, 0.0], 1: [-1.0, 0.0], 2: [0.0, 3.0]}]
)
def test_search_handles_fewer_rows_than_k(spark, vectors):
    df = create_local_df(spark, vectors.items(), SCHEMA)
    index = vector_search.build_index(df)
    actual_df = vector_search.search(
        index,
        df,
        k=5,
        candidates=vector_search.estimate_candidates_for_recall(index, k=5),
    )
    assert_same_rows(actual_df, brute_force_knn(vectors, vectors, 5))


def test_job_reaches_90_percent_recall_with_exact_scores(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input_rows(data_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = [
        tuple(row.values()) for row in records(jobs.nearest_embeddings(spark, data_dir))
    ]
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    cosines = {(query_id, vec_id): cosine for query_id, _, vec_id, cosine in expected}
    assert all(
        abs(cosines.get((query_id, vec_id), score) - score) < 1e-14
        for query_id, _, vec_id, score in actual
    )
