"""Column expressions for planar geometries stored as nested arrays: polygons, rings, vertices, [x, y]."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from needmap.functions.labels import first_matching_label

GEOMETRY_TYPE = "array<array<array<array<double>>>>"
MIN_RING_VERTICES = 4
MIN_RING_AREA = 1e-12


def flatten_vertices(geometry: Column | str) -> Column:
    """Return the vertices of all rings, including closing vertices."""
    return F.flatten(F.flatten(geometry))


def vertex_count(geometry: Column | str) -> Column:
    return F.array_size(flatten_vertices(geometry)).cast("bigint")


def is_finite_vertex(vertex: Column) -> Column:
    return F.coalesce(
        (F.abs(F.get(vertex, 0)) < math.inf) & (F.abs(F.get(vertex, 1)) < math.inf),
        F.lit(False),
    )


def signed_area(ring: Column) -> Column:
    """Compute the signed area of a closed ring, which is negative if the ring is clockwise.

    The area is measured relative to the first vertex to avoid floating-point cancellation.
    """
    twice_area = F.aggregate(
        F.sequence(F.lit(1), F.size(ring) - 2),
        F.lit(0.0),
        lambda acc, i: acc
        + (ring[i][0] - ring[0][0]) * (ring[i + 1][1] - ring[i - 1][1]),
    )
    return twice_area / 2


def ring_area(ring: Column) -> Column:
    return F.abs(signed_area(ring))


def surface(geometry: Column | str) -> Column:
    """Compute the area of a well-formed geometry as shells minus holes, regardless of winding order."""

    def polygon_area(polygon: Column) -> Column:
        signed_areas = F.transform(
            polygon, lambda ring, i: ring_area(ring) * F.when(i == 0, 1).otherwise(-1)
        )
        return F.aggregate(signed_areas, F.lit(0.0), lambda acc, area: acc + area)

    return F.aggregate(
        geometry, F.lit(0.0), lambda acc, polygon: acc + polygon_area(polygon)
    )


def find_structural_defect(geometry: Column | str) -> Column:
    """Return the first reason a geometry is not a set of closed rings, or null if it is well formed."""

    def is_empty(items: Column | str) -> Column:
        return F.isnull(items) | (F.size(items) == 0)

    def is_malformed(ring: Column) -> Column:
        return ring.isNull() | ~F.forall(ring, is_finite_vertex)

    def is_open(ring: Column) -> Column:
        return F.slice(ring[0], 1, 2) != F.slice(F.element_at(ring, -1), 1, 2)

    return first_matching_label(
        {
            "missing": is_empty(geometry),
            "malformed": F.exists(
                geometry,
                lambda polygon: is_empty(polygon) | F.exists(polygon, is_malformed),
            ),
            "too_few_points": F.exists(
                F.flatten(geometry), lambda ring: F.size(ring) < MIN_RING_VERTICES
            ),
            "open_ring": F.exists(F.flatten(geometry), is_open),
        }
    )


def has_zero_area_ring(geometry: Column | str) -> Column:
    """Check whether a well-formed geometry contains a zero-area ring."""
    return F.exists(F.flatten(geometry), lambda ring: ring_area(ring) < MIN_RING_AREA)


def repair_rings(geometry: Column | str) -> Column:
    """Remove invalid and consecutive duplicate vertices, and close every ring.

    Rings left with fewer than three vertices, excluding the closing one, are dropped, as are polygons that lose their
    shell.
    """

    def close_ring(ring: Column) -> Column:
        valid_vertices = F.transform(
            F.filter(ring, is_finite_vertex), lambda vertex: F.slice(vertex, 1, 2)
        )
        return F.concat(valid_vertices, F.slice(valid_vertices, 1, 1))

    def drop_consecutive_duplicates(ring: Column) -> Column:
        return F.filter(ring, lambda vertex, i: ~vertex.eqNullSafe(F.get(ring, i - 1)))

    def has_enough_vertices(ring: Column) -> Column:
        return F.size(ring) >= MIN_RING_VERTICES

    cleaned = F.transform(
        geometry,
        lambda polygon: F.transform(
            F.transform(polygon, close_ring), drop_consecutive_duplicates
        ),
    )
    with_shell = F.filter(
        cleaned, lambda polygon: has_enough_vertices(F.get(polygon, 0))
    )
    return F.transform(
        with_shell, lambda polygon: F.filter(polygon, has_enough_vertices)
    )
