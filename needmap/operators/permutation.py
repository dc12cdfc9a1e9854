"""Permutation test for global Moran's I.

Areas are indexed from west to east and their links are partitioned into blocks of bounded size. Since a permutation can
be evaluated position by position, each block independently determines which scores map to its areas and computes its
partial sum of every permuted statistic. The scores are broadcast if they fit under a configurable threshold. Otherwise
each range of areas applies the inverse permutations and sends its scores to their destination ranges, which shuffles 8
bytes per area and permutation. Both strategies give the same result, and neither creates a row per area and
permutation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needmap.kernels.batches import regrouped
from needmap.kernels.shuffles import BATCH, block_sums, pack_block, shuffled_positions
from needmap.operators.autocorrelation import TIE_TOLERANCE, Field
from needmap.operators.frames import join_dimension
from needmap.operators.ranks import with_row_index
from needmap.session import core_count, materialize
from needmap.specs import N_PERMUTATIONS, SEED, SIGNIFICANCE_LEVEL

# Broadcast threshold for the scores, which take 8 bytes each.
BROADCAST_SETTING = "spark.needmap.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
# Above the threshold, scores are shuffled in waves of about this size, with at least one batch of permutations each.
WAVE_BYTES = 64 << 30
LINKS_PER_BLOCK = 1_000_000
AREAS_PER_BLOCK = 200_000
# With broadcast scores, a task streams through its block and holds this many links in memory at a time.
LINKS_PER_CHUNK = 1 << 17

_BLOCK_SCHEMA = "home int, away int, areas binary, ends binary, weights binary"
_SUMS_SCHEMA = "batch int, sums array<double>"
_SHUFFLED_BLOCK_SCHEMA = f"home int, away int, owner int, ends binary, weights binary, scores binary, {_SUMS_SCHEMA}"


def run_permutation_tests(
    field: Field,
    links: DataFrame,
    weight_cols: Sequence[str] = ("weight",),
    n_permutations: int = N_PERMUTATIONS,
    seed: int = SEED,
) -> dict[str, dict[str, Any]]:
    """Run the permutation test on ``field`` for each of the ``weight_cols`` of ``links``; a null weight means no link.

    ``field.places`` needs a ``centroid_x``, which keeps blocks spatially compact; an optional ``centroid_y`` does the
    same for the chunks of a block. Each result has ``n_areas``, ``n_islands``, ``n_permutations`` and, where they are
    defined, ``moran_i``, ``p_value``, ``z_score`` and ``significant``.
    """
    n = field.n
    indexed_areas = _index_areas(field.places)
    pairs = links.select("area", "neighbour", *weight_cols)
    for endpoint, extra_cols in (("neighbour", []), ("area", ["northward"])):
        endpoint_lookup = indexed_areas.selectExpr(
            f"area AS {endpoint}",
            f"position AS {endpoint}_at",
            f"deviation AS {endpoint}_z",
            *extra_cols,
        )
        pairs = join_dimension(pairs, endpoint_lookup, [endpoint], "inner").drop(
            endpoint
        )
    pairs = materialize(pairs)
    n_pairs, *observed_sums = pairs.selectExpr(
        "count(*)",
        *(
            f"struct(sum({name}), sum({name} * area_z * neighbour_z))"
            for name in weight_cols
        ),
    ).collect()[0]
    permuted_sums = None
    if n_pairs and field.sum_squares:
        permuted_sums = _compute_permutation_sums(
            indexed_areas.select("position", "deviation"),
            pairs,
            weight_cols,
            n,
            n_pairs,
            n_permutations,
            seed,
        )

    results = {}
    for i, (name, (total_weight, cross_product)) in enumerate(
        zip(weight_cols, observed_sums)
    ):
        n_linked = round(total_weight or 0)
        results[name] = {
            "n_areas": n,
            "n_islands": n - n_linked,
            "n_permutations": n_permutations,
        }
        if permuted_sums is not None and n_linked:
            scale = n / n_linked / field.sum_squares
            results[name] |= _summarize_test(
                cross_product * scale, permuted_sums[i] * scale
            )
    return results


def _summarize_test(statistic: float, permuted: np.ndarray) -> dict[str, Any]:
    if permuted.std() <= TIE_TOLERANCE:
        return {"moran_i": statistic}
    n_upper_tail = int(np.sum(permuted >= statistic - TIE_TOLERANCE))
    p_value = (min(n_upper_tail, len(permuted) - n_upper_tail) + 1) / (
        len(permuted) + 1
    )
    z_score = float((statistic - permuted.mean()) / permuted.std())
    return {
        "moran_i": statistic,
        "p_value": p_value,
        "z_score": z_score,
        "significant": p_value < SIGNIFICANCE_LEVEL,
    }


def _index_areas(places: DataFrame) -> DataFrame:
    """Index the areas from west to east. A tiny jitter hashed from the name breaks ties between co-located areas."""
    x_sort_key = F.expr("centroid_x + (1 + abs(centroid_x)) * xxhash64(area) * 1e-26")
    y_sort_key = F.col(
        "centroid_y" if "centroid_y" in places.columns else "centroid_x"
    ).cast("float")
    keyed = places.select(
        "area", "deviation", x_sort_key.alias("eastward"), y_sort_key.alias("northward")
    )
    return materialize(
        with_row_index(keyed, "position", "eastward", "area").drop("eastward")
    )


def _build_link_blocks(
    pairs: DataFrame, weight_cols: Sequence[str], range_size: int, n_ranges: int
) -> DataFrame:
    """Return one row per block, serialized by ``pack_block``.

    A block holds the links from a source range (``home``) to a target range (``away``), each of ``range_size``
    positions.
    """

    def serialize_block(block: pa.Table) -> pa.Table:
        packed = {
            name: [content] for name, content in pack_block(block, weight_cols).items()
        }
        return pa.table(
            {"home": block["home"][:1], "away": block["away"][:1], **packed}
        )

    target_range_expr = f"int(neighbour_at div {range_size}) AS away"
    keyed_pairs = pairs.selectExpr(
        "area_at",
        "neighbour_at",
        *weight_cols,
        f"int(area_at div {range_size}) AS home",
        target_range_expr,
    )
    return (
        keyed_pairs.repartitionById(n_ranges, "home")
        .groupBy("home", "away")
        .applyInArrow(serialize_block, _BLOCK_SCHEMA)
    )


def _compute_permutation_sums(
    scores: DataFrame,
    pairs: DataFrame,
    weight_cols: Sequence[str],
    n: int,
    n_pairs: int,
    n_permutations: int,
    seed: int,
) -> np.ndarray:
    """Return the sums of weighted cross products, with a row per weight column and a column per permutation."""
    spark = scores.sparkSession
    batches = range(math.ceil(n_permutations / BATCH))
    range_size = min(
        AREAS_PER_BLOCK,
        math.ceil(n / max(core_count(spark), n_pairs / LINKS_PER_BLOCK)),
    )
    exceeds_broadcast_limit = 8 * n > int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    n_ranges = math.ceil(n / range_size)
    permute = partial(shuffled_positions, n=n, seed=seed)
    if exceeds_broadcast_limit:
        waves = _sums_via_shuffle(
            scores,
            _build_link_blocks(pairs, weight_cols, range_size, n_ranges),
            batches,
            permute,
            n,
            range_size,
        )
    else:
        keyed_pairs = pairs.selectExpr(
            "area_at",
            "neighbour_at",
            *weight_cols,
            "northward",
            f"int(area_at div {range_size}) AS home",
        )
        links = keyed_pairs.repartitionById(n_ranges, "home").sortWithinPartitions(
            "northward", "area_at"
        )
        waves = [
            _sums_via_broadcast(
                scores, links.drop("northward", "home"), weight_cols, batches, permute
            )
        ]
    totals = (
        partial_sums.select("batch", F.posexplode("sums"))
        .groupBy("batch", "pos")
        .sum("col")
        for partial_sums in waves
    )
    sorted_totals = pa.concat_tables([wave.toArrow() for wave in totals]).sort_by(
        [("batch", "ascending"), ("pos", "ascending")]
    )
    return np.hstack(
        sorted_totals["sum(col)"].to_numpy().reshape(len(batches), -1, BATCH)
    )[:, :n_permutations]


def _sums_via_broadcast(
    scores: DataFrame,
    links: DataFrame,
    weight_cols: Sequence[str],
    batches: range,
    permute: Callable,
) -> DataFrame:
    """Compute partial sums for each chunk of ``LINKS_PER_CHUNK`` links, using broadcast scores.

    Link order only affects how many areas are permuted in more than one chunk.
    """
    broadcast_scores = scores.sparkSession.sparkContext.broadcast(
        scores.toArrow().sort_by("position")["deviation"].to_numpy()
    )

    def compute_chunk_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in regrouped(record_batches, LINKS_PER_CHUNK):
            block = pack_block(chunk, weight_cols)
            areas = np.frombuffer(block["areas"], np.int64)
            sums = [
                block_sums(
                    block, broadcast_scores.value.take(permute(areas, batch=batch))
                )
                for batch in batches
            ]
            yield pa.record_batch(
                {"batch": pa.array(batches, pa.int32()), "sums": sums}
            )

    return links.mapInArrow(compute_chunk_sums, _SUMS_SCHEMA)


def _sums_via_shuffle(
    scores: DataFrame,
    blocks: DataFrame,
    batches: range,
    permute: Callable,
    n: int,
    range_size: int,
) -> Iterator[DataFrame]:
    """Yield the blocks' partial sums, one wave of batches at a time, pushing scores to tasks to avoid lookups.

    Scores are shuffled without their positions: the receiving range applies the forward permutations to recover their
    order. It sums its internal links immediately, and forwards only the scores needed for links to other ranges.
    """
    shuffled_block_schema = to_arrow_schema(StructType.fromDDL(_SHUFFLED_BLOCK_SCHEMA))

    def serialize_page(page: pa.Table) -> pa.Table:
        values = page.sort_by("position")["deviation"].to_numpy()
        return pa.table({"page": page["page"][:1], "scores": [values.tobytes()]})

    def route_scores(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in (
            page for record_batch in record_batches for page in record_batch.to_pylist()
        ):
            values = np.frombuffer(page["scores"])
            target_ranges = (
                permute(
                    page["page"] * range_size + np.arange(len(values)),
                    batch=page["batch"],
                    inverse=True,
                )
                // range_size
            )
            order = target_ranges.argsort(axis=None, kind="stable")
            owners, offsets = np.unique(
                target_ranges.ravel()[order].astype(np.int32), return_index=True
            )
            payloads = [
                part.tobytes() for part in np.split(values[order // BATCH], offsets[1:])
            ]
            key_cols = {
                name: np.full_like(owners, page[name]) for name in ("batch", "page")
            }
            yield pa.record_batch({"owner": owners, **key_cols, "scores": payloads})

    def apply_scores_to_blocks(payloads: pa.Table, owned_blocks: pa.Table) -> pa.Table:
        owner = payloads["owner"][0].as_py()
        batch = payloads["batch"][0].as_py()
        source_positions = permute(
            np.arange(owner * range_size, min(n, (owner + 1) * range_size)), batch=batch
        )
        permuted_scores = np.empty(source_positions.shape)
        permuted_scores.flat[source_positions.argsort(axis=None)] = np.frombuffer(
            b"".join(payloads.sort_by("page")["scores"].to_pylist())
        )
        rows = []
        for block in owned_blocks.to_pylist():
            areas = np.frombuffer(block["areas"], np.int64)
            local_scores = permuted_scores[
                areas[areas // range_size == owner] % range_size
            ]
            if block["home"] == block["away"]:
                rows.append(
                    block
                    | {
                        "sums": block_sums(block, local_scores),
                        "ends": None,
                        "weights": None,
                    }
                )
            else:
                rows.append(block | {"scores": local_scores.tobytes()})
        return pa.Table.from_pylist(rows, shuffled_block_schema)

    def finalize_block_sums(block_parts: pa.Table) -> pa.Table:
        rows = block_parts.sort_by("owner").to_pylist()
        block = next(row for row in rows if row["owner"] == row["home"])
        if (sums := block["sums"]) is None:
            sums = block_sums(
                block,
                np.frombuffer(b"".join(row["scores"] for row in rows)).reshape(
                    -1, BATCH
                ),
            )
        return pa.table({"batch": block_parts["batch"][:1], "sums": [sums]})

    def assign_block_owners(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit each block for its source range and, if it spans two ranges, a reduced copy for its target range.

        The copy holds only the target range's own areas, since one range may be the target of very many blocks.
        """
        for record_batch in record_batches:
            for block in record_batch.to_pylist():
                areas = np.frombuffer(block["areas"], np.int64)
                target_fields = {
                    "owner": block["away"],
                    "areas": areas[areas // range_size == block["away"]].tobytes(),
                }
                block_parts = [
                    block | {"owner": block["home"]},
                    block | target_fields | {"ends": None, "weights": None},
                ]
                schema = record_batch.schema.append(pa.field("owner", pa.int32()))
                yield pa.RecordBatch.from_pylist(
                    block_parts[: 1 + (block["home"] != block["away"])], schema
                )

    partitioned_scores = scores.withColumn(
        "page", F.expr(f"int(position div {range_size})")
    ).repartitionById(math.ceil(n / range_size), "page")
    pages = materialize(
        partitioned_scores.groupBy("page").applyInArrow(
            serialize_page, "page int, scores binary"
        )
    )
    assigned_blocks = materialize(
        blocks.mapInArrow(assign_block_owners, f"{_BLOCK_SCHEMA}, owner int")
    )
    batches_per_wave = max(1, WAVE_BYTES // (8 * BATCH * n))
    for start in batches[::batches_per_wave]:
        batch_col = F.explode(F.lit(list(batches[start : start + batches_per_wave])))
        routed_scores = pages.withColumn("batch", batch_col).mapInArrow(
            route_scores, "owner int, batch int, page int, scores binary"
        )
        cogrouped = routed_scores.groupBy("owner", "batch").cogroup(
            assigned_blocks.withColumn("batch", batch_col).groupBy("owner", "batch")
        )
        yield cogrouped.applyInArrow(
            apply_scores_to_blocks, _SHUFFLED_BLOCK_SCHEMA
        ).groupBy("home", "away", "batch").applyInArrow(
            finalize_block_sums, _SUMS_SCHEMA
        )
