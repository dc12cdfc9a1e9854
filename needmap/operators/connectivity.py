"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needmap.operators.frames import join_dimension
from needmap.session import materialize

LINKS_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, locality_col: str = "area", min_blocks: int = 1
) -> DataFrame:
    """Label every ``area`` and ``neighbour`` in ``edges`` with a representative vertex of its ``component``.

    Edges are range-partitioned by ``locality_col`` into blocks of bounded size, and each block contracts its local
    components to one representative each. An area that appears in several blocks connects their representatives. These
    cross-block edges form a much smaller graph that is solved recursively, so even a very long chain takes few passes.
    Vertex ids may be strings or numbers.
    """
    edges = materialize(edges)
    n_blocks = max(min_blocks, math.ceil(edges.count() / LINKS_PER_BLOCK))
    partitioned_edges = (
        edges.repartitionByRange(n_blocks, locality_col, "area", "neighbour")
        if n_blocks > 1
        else edges.coalesce(1)
    )
    id_type = edges.schema["area"].dataType.simpleString()
    local_components = materialize(
        partitioned_edges.select("area", "neighbour").mapInArrow(
            _make_contraction_fn(), f"area {id_type}, component {id_type}"
        )
    )
    if n_blocks == 1:
        return local_components
    min_labels = local_components.groupBy("area").agg(
        F.min("component").alias("chosen")
    )
    cross_block_edges = local_components.join(min_labels, "area").where(
        "component != chosen"
    )
    merged_components = connected_components(
        cross_block_edges.selectExpr(
            "chosen AS area", "component AS neighbour"
        ).distinct()
    )
    labelled_df = join_dimension(
        min_labels, merged_components.withColumnRenamed("area", "chosen"), ["chosen"]
    )
    return labelled_df.select(
        "area", F.coalesce("component", "chosen").alias("component")
    )


def _make_contraction_fn() -> Callable:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        encoded = pa.concat_arrays(
            [batch[col_name] for col_name in ("area", "neighbour") for batch in batches]
        ).dictionary_encode()
        # Random priorities prevent a chain with sorted ids from shrinking by only one edge per pass.
        priority = np.random.default_rng(len(encoded)).permutation(
            len(encoded.dictionary)
        )
        endpoints = priority[encoded.indices.to_numpy()].reshape(2, -1)
        parent = np.arange(len(priority))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        representatives = encoded.dictionary.take(priority.argsort()[parent[priority]])
        yield pa.record_batch(
            {"area": encoded.dictionary, "component": representatives}
        )

    return contract_partition
