"""Geometry validation, repair, simplification and centroids. Inputs have a unique ``shape_id`` and a ``geom``.

Geometries are processed in their input partitions. Only those that must be rebuilt are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.functions.labels import first_matching_label
from needmap.functions.nested import let, record
from needmap.functions.numeric import finite
from needmap.functions.outlines import (
    MIN_RING_AREA,
    MIN_RING_VERTICES,
    GEOMETRY_TYPE,
    repair_rings,
    find_structural_defect,
    has_zero_area_ring,
)
from needmap.kernels.rings import checked_reductions, has_crossing
from needmap.operators.frames import with_column_once
from needmap.operators.untangling import untangle
from needmap.session import materialize_as_table


def with_defect(
    shapes: DataFrame,
    geom_col: str = "geom",
    output_col: str = "defect",
    well_formed: bool = False,
) -> DataFrame:
    """Add the geometry's first defect, or null if it is valid. ``well_formed`` skips the first four checks.

    The defects are, in order: missing, malformed, too_few_points, open_ring, zero_area and crossing. Touching,
    collinear overlap, repeated vertices, ring orientation and hole placement are not checked.
    """
    checked_df = with_column_once(
        shapes, output_col, _ring_defect(geom_col, well_formed)
    )
    self_intersects = _has_self_intersection(
        F.when(F.isnull(output_col), F.col(geom_col))
    )
    return checked_df.withColumn(
        output_col, F.coalesce(output_col, F.when(self_intersects, "crossing"))
    )


def simplify_shapes(valid_shapes: DataFrame, tolerance: Column | float) -> DataFrame:
    """Simplify ``geom`` with Douglas-Peucker. If the result is invalid, keep the input and set ``kept_original``."""
    simplify_udf = F.arrow_udf(
        checked_reductions, f"geom {GEOMETRY_TYPE}, crosses boolean"
    ).asNondeterministic()
    simplified_df = valid_shapes.withColumn(
        "reduced", simplify_udf("geom", F.lit(tolerance).cast("double"))
    )
    is_invalid = F.col("reduced.crosses") | has_zero_area_ring(
        "reduced.geom"
    ).eqNullSafe(True)
    checked_df = with_column_once(simplified_df, "kept_original", is_invalid)
    return checked_df.withColumn(
        "geom", F.expr("if(kept_original, geom, reduced.geom)")
    ).drop("reduced")


def repair_shapes(shapes: DataFrame) -> DataFrame:
    """Replace ``geom`` with a valid geometry or null, and add the detected ``defect`` and a ``status``.

    The status is ``valid`` for an unchanged geometry, ``repaired`` if it now passes validation, or ``unrepairable`` if
    it encloses no area. Closing the rings fixes most geometries. Only those that still self-intersect or have a
    zero-area ring are decomposed, shuffled and rebuilt.
    """

    def repair_if_defective(defect: Column) -> Column:
        def build_repair_result(closed_geom: Column) -> Column:
            return record(
                defect=defect,
                closed=F.when(F.size(closed_geom) > 0, closed_geom),
                is_flat=has_zero_area_ring(closed_geom),
            )

        return let(
            F.when(defect.isNotNull(), repair_rings("geom")), build_repair_result
        )

    # Compute the UDF input separately: Spark does not reliably plan a UDF whose argument contains nested lambdas.
    closed_df = with_column_once(
        shapes, "form", let(_ring_defect("geom"), repair_if_defective)
    )
    geom = F.expr("if(form.defect IS NULL, geom, form.closed)")
    result_cols = {
        "geom": geom,
        "defect": F.expr("coalesce(form.defect, if(crosses, 'crossing', NULL))"),
        "is_tangled": F.expr("crosses OR form.is_flat <=> true"),
    }
    checked_df = (
        closed_df.withColumn("crosses", _has_self_intersection(geom))
        .withColumns(result_cols)
        .drop("form", "crosses")
    )
    checked_df = materialize_as_table(checked_df)
    result_df = checked_df.where("NOT is_tangled")
    to_rebuild_df = checked_df.where("is_tangled")
    if not to_rebuild_df.isEmpty():
        rebuilt_df = (
            with_defect(untangle(to_rebuild_df)).where("defect IS NULL").drop("defect")
        )
        result_df = result_df.unionByName(
            to_rebuild_df.drop("geom").join(
                materialize_as_table(rebuilt_df), "shape_id", "left"
            )
        )
    status = first_matching_label(
        {"valid": F.isnull("defect"), "repaired": F.isnotnull("geom")},
        otherwise="unrepairable",
    )
    return result_df.withColumn("status", status).drop("is_tangled")


def compute_shape_centroids(shapes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the area-weighted centroid, ``surface`` and ``keep_cols`` of each well-formed shape with positive area.

    Shoelace sums are computed relative to each ring's minimum vertex, and rings are summed in sorted order. This avoids
    floating-point cancellation and gives equal geometries bit-identical centroids, so that they tie as neighbours.
    """
    is_closed = " AND ".join(
        f"get(ring[0], {axis}) = get(element_at(ring, -1), {axis})" for axis in (0, 1)
    )
    edge_indices = f"if(size(ring) >= {MIN_RING_VERTICES} AND {is_closed}, sequence(1, size(ring) - 1), NULL)"
    edges_df = (
        shapes.selectExpr(
            "shape_id", *keep_cols, "posexplode_outer(geom) AS (polygon_no, polygon)"
        )
        .selectExpr(
            "* EXCEPT (polygon)", "posexplode_outer(polygon) AS (ring_no, ring)"
        )
        .selectExpr("*", "explode(array(array_min(ring))) AS origin")
        .selectExpr("*", f"explode_outer({edge_indices}) AS i")
        .selectExpr(
            "* EXCEPT (ring, origin, i)",
            "get(origin, 0) AS x0",
            "get(origin, 1) AS y0",
            "get(ring[i - 1], 0) - x0 AS x1",
            "get(ring[i - 1], 1) - y0 AS y1",
            "get(ring[i], 0) - x0 AS x2",
            "get(ring[i], 1) - y0 AS y2",
            # A missing vertex or coordinate makes the ring's area NaN, as a non-finite coordinate does.
            "coalesce(x1 * y2 - x2 * y1, double('NaN')) AS swept",
        )
    )
    rings_df = edges_df.groupBy("shape_id", *keep_cols, "polygon_no", "ring_no").agg(
        F.expr("if(ring_no = 0, 0.5d, -0.5d) * abs(sum(swept)) AS weight"),
        F.expr("min(x0) + try_divide(sum((x1 + x2) * swept), 3 * sum(swept)) AS x"),
        F.expr("min(y0) + try_divide(sum((y1 + y2) * swept), 3 * sum(swept)) AS y"),
    )
    weighted_sum_sql = (
        "aggregate(rings, 0d, (so_far, ring) -> so_far + ring.weight * {})".format
    )
    surfaces_df = (
        rings_df.groupBy("shape_id", *keep_cols)
        .agg(
            F.expr("sort_array(collect_list(struct(weight, x, y))) AS rings"),
            F.expr("min(abs(weight)) AS smallest"),
        )
        .where(F.col("smallest") >= MIN_RING_AREA)
        .withColumn("surface", F.expr(weighted_sum_sql(1)))
    )
    centroid_exprs = (
        f"{weighted_sum_sql(f'ring.{axis}')} / surface AS centroid_{axis}"
        for axis in "xy"
    )
    return surfaces_df.where(finite("surface") > 0).selectExpr(
        "shape_id", *keep_cols, *centroid_exprs, "surface"
    )


def compute_area_centroids(shapes: DataFrame) -> DataFrame:
    """Return one centroid per named area, taken from its usable shape with the smallest ``shape_id``."""
    centroids_df = compute_shape_centroids(shapes.where("area IS NOT NULL"), "area")
    agg_exprs = (
        F.min_by(name, "shape_id").alias(name)
        for name in ("centroid_x", "centroid_y", "surface")
    )
    return centroids_df.groupBy("area").agg(
        F.min("shape_id").alias("shape_id"), *agg_exprs
    )


def _ring_defect(geom: Column | str, well_formed: bool = False) -> Column:
    """Return the first defect that can be detected without segment intersection tests."""
    zero_area_defect = F.when(has_zero_area_ring(geom), "zero_area")
    return (
        zero_area_defect
        if well_formed
        else F.coalesce(find_structural_defect(geom), zero_area_defect)
    )


def _has_self_intersection(geom: Column) -> Column:
    return F.arrow_udf(has_crossing, "boolean").asNondeterministic()(geom)
