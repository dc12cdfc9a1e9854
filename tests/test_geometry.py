"""Test geometry validation, centroids, simplification and repair."""

import json
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from needmap.operators import geometry
from needmap.plans import outlines
from needmap.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_input_rows,
    records,
    ring,
    make_shapes_df,
    make_square,
    stated,
    write_inputs,
)


def compute_winding_numbers(points, vertices):
    """Compute a ring's winding number around each point by summing the angles subtended by its edges."""
    rays = np.array(vertices) @ [1, 1j] - (points @ [1, 1j])[:, None]
    return np.round(np.angle(rays[:, 1:] / rays[:, :-1]).sum(axis=1) / math.tau)


def points_in_outline(points, geom):
    ring_masks = [
        [compute_winding_numbers(points, vertices) != 0 for vertices in polygon]
        for polygon in geom
    ]
    return np.any(
        [shell & ~np.any(holes, axis=0) for shell, *holes in ring_masks], axis=0
    )


# Case name -> (geometry, expected defect, expected surface area after repair).
CASES = {
    "plain": ([[make_square(0, 0, 2)]], None, 4.0),
    "holed": ([[make_square(0, 0, 4), make_square(1, 1, 1)]], None, 15.0),
    "touching": ([[make_square(0, 0, 1)], [make_square(1, 0.5, 1)]], None, 2.0),
    "with heights": (
        [
            [
                [
                    [0.0, 0.0, 1.0],
                    [1.0, 0.0, None],
                    [1.0, 0.0],
                    [0.0, 1.0],
                    [0.0, 0.0, 2.0],
                ]
            ]
        ],
        None,
        0.5,
    ),
    "null": (None, "missing", None),
    "empty": ([], "missing", None),
    "empty polygon": ([[make_square(0, 0, 1)], [], None], "malformed", 1.0),
    "null ring": ([[make_square(0, 0, 1), None]], "malformed", 1.0),
    "bad vertices": (
        [[[None, [1.0], [math.nan, 0.0], [0.0, math.inf], *make_square(0, 0, 1)]]],
        "malformed",
        1.0,
    ),
    "empty ring": ([[make_square(0, 0, 1), []]], "too_few_points", 1.0),
    "short": ([[ring(0, 0, 1, 1)]], "too_few_points", None),
    "open": ([[make_square(0, 0, 3)[:-1]]], "open_ring", 9.0),
    "flat": ([[ring(0, 0, 1, 1, 2, 2)]], "zero_area", None),
    "even bow tie": ([[ring(0, 0, 2, 2, 2, 0, 0, 2)]], "zero_area", 2.0),
    "bow tie": ([[ring(0, 0, 3, 3, 3, -1, 0, 2)]], "crossing", 5.0),
    "stuttering bow tie": (
        [[[[0.0, 0.0, None], *ring(0, 0, 3, 3, 3, 3, 3, -1, 0, 2)]]],
        "crossing",
        5.0,
    ),
    "overlapping parts": (
        [[make_square(0, 0, 2)], [make_square(1, 1, 2)]],
        "crossing",
        7.0,
    ),
    "hole over the edge": (
        [[make_square(0, 0, 4), make_square(3, 1, 2), make_square(1, 1, 1)]],
        "crossing",
        13.0,
    ),
}


def test_classifies_defects_and_repairs_shapes_with_nonzero_area(spark):
    df = make_shapes_df(spark, [(name, geom) for name, (geom, _, _) in CASES.items()])
    for row in records(geometry.repair_shapes(df)):
        original, defect, surface_area = CASES[row["area"]]
        assert row["defect"] == defect, row["area"]
        assert row["status"] == (
            "valid"
            if defect is None
            else "repaired" if surface_area else "unrepairable"
        ), row["area"]
        assert (
            row["geom"] and brute_force.surface_and_centroid(row["geom"])[0]
        ) == surface_area, row["area"]
        assert defect or row["geom"] == original


@pytest.mark.parametrize("n_partitions", [1, 4, 8])
@pytest.mark.parametrize(
    "names",
    [["plain", "short"], ["short"], ["null"], ["null", "empty"], ["plain", "flat"]],
)
def test_repair_handles_batches_without_repairable_rings(spark, names, n_partitions):
    df = make_shapes_df(spark, [(name, CASES[name][0]) for name in names]).repartition(
        n_partitions
    )
    expected = [
        (name, "valid" if name == "plain" else "unrepairable") for name in names
    ]
    assert_same_rows(geometry.repair_shapes(df).select("area", "status"), expected)


@pytest.mark.parametrize(
    "hollow", [[None], [[]], [None, []], [[[]]], [[None], None]], ids=str
)
def test_kernels_handle_batches_empty_at_any_nesting_depth(spark, hollow):
    df = make_shapes_df(spark, [(None, geom) for geom in hollow]).coalesce(1)
    assert {
        row["defect"]
        for row in records(geometry.with_defect(df, well_formed=True).drop("geom"))
    } == {None}
    assert [row.geom for row in geometry.simplify_shapes(df, 1.0).collect()] == hollow


def test_boundary_without_usable_ring_is_unrepairable(spark, tmp_path):
    rings = {"Hill": ring(0, 0, 2, 0, 0, 1), "Bay": [[0, 0], [1, 0]]}
    features = [
        {
            "properties": {"WADMPR": name},
            "geometry": {"type": "Polygon", "coordinates": [vertices]},
        }
        for name, vertices in rings.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        boundary_files=[(1, 1, "mirror", "f", json.dumps({"features": features}))],
        area_list=[(1, "HILL", False), (2, "BAY", False)],
        area_aliases=[],
        dataset_specs=[],
    )
    actual_df = outlines.boundaries_to_shapes(spark, data_dir).select(
        "area", "outcome", "surface"
    )
    assert_same_rows(
        actual_df, [("Hill", "unchanged", 1.0), ("Bay", "unrepairable", None)]
    )


def make_self_intersecting_case(seed):
    """Return a self-intersecting multipolygon (two shells, one with a hole) and random point-in-polygon test points."""
    rng = np.random.default_rng(seed)

    def make_random_ring():
        vertices = (
            rng.permutation(36)[:7, None] // [1, 6] % 6
            if seed % 2
            else rng.random((7, 2)) * 5
        )
        return ring(*vertices.ravel())

    return [[make_random_ring(), make_random_ring()], [make_random_ring()]], rng.random(
        (4000, 2)
    ) * 5


def test_intersection_detection_and_simplification_match_brute_force(spark):
    rng = np.random.default_rng(2)

    def make_star_ring(n_vertices, radius, jitter):
        angles = np.sort(rng.random(n_vertices)) * math.tau + rng.normal(
            0, jitter, n_vertices
        )
        vertices = radius * (0.4 + rng.random(n_vertices)) * np.exp(1j * angles)
        return ring(*(np.round(vertices.view(float) * 64) / 64))

    geoms = [
        [[make_star_ring(n_vertices, 4, 0.03), make_star_ring(5, 1, 0)]]
        for n_vertices in rng.integers(3, 30, 150)
    ]
    validated_df = geometry.with_defect(
        make_shapes_df(spark, ((None, geom) for geom in geoms))
    )
    valid_ids = [
        shape_id
        for shape_id, geom in enumerate(geoms)
        if brute_force.is_valid_outline(geom)
    ]
    assert 20 < len(valid_ids) < 130
    expected = [
        (shape_id, *brute_force.simplify_outline(geoms[shape_id], 2.5))
        for shape_id in valid_ids
    ]
    assert {kept_original for _, _, kept_original in expected} == {True, False}
    simplified_df = geometry.simplify_shapes(validated_df.where("defect IS NULL"), 2.5)
    assert_same_rows(
        simplified_df.select("shape_id", "geom", "kept_original"), expected
    )


def test_detects_single_self_intersection_in_large_ring(spark):
    angles = np.linspace(0, math.tau, 60_000, endpoint=False)
    valid_ring = ring(
        *((1 + 1e-4 * (-1) ** np.arange(60_000)) * np.exp(1j * angles)).view(float)
    )
    intersecting_ring = [
        *valid_ring[:777],
        valid_ring[779],
        valid_ring[778],
        valid_ring[777],
        *valid_ring[780:],
    ]
    validated_df = geometry.with_defect(
        make_shapes_df(
            spark, [("coast", [[valid_ring]]), ("knotted", [[intersecting_ring]])]
        )
    )
    assert_same_rows(
        validated_df.select("area", "defect"),
        [("coast", None), ("knotted", "crossing")],
    )


def test_area_centroid_uses_first_usable_shape(spark):
    reversed_ring = make_square(0, 0, 4)[::-1]
    named_geoms = [
        ("holed", [[make_square(0, 0, 3)[:-1]]]),
        ("holed", [[[*reversed_ring[2:], *reversed_ring[:3]], make_square(0, 0, 2)]]),
        ("holed", [[make_square(9, 9, 1)]]),
        ("islands", [[make_square(0, 0, 1)], [make_square(2, 0, 1)]]),
        ("all hole", [[make_square(0, 0, 1), make_square(0, 0, 2)]]),
        ("flat hole", [[make_square(0, 0, 4), ring(1, 1, 2, 2, 3, 3)]]),
        (None, [[make_square(0, 0, 1)]]),
    ]
    expected = [("holed", 1, 7 / 3, 7 / 3, 12.0), ("islands", 3, 1.5, 0.5, 2.0)]
    assert_same_rows(
        geometry.compute_area_centroids(make_shapes_df(spark, named_geoms)), expected
    )


def test_multipolygon_centroid_is_identical_for_any_polygon_order(spark):
    rng = np.random.default_rng(6)
    polygons = [[make_square(*rng.random(3))] for _ in range(9)]
    shuffled_copies = [
        (f"copy {copy_no}", [polygons[i] for i in rng.permutation(9)])
        for copy_no in range(20)
    ]
    assert (
        geometry.compute_area_centroids(make_shapes_df(spark, shuffled_copies))
        .select("centroid_x", "centroid_y")
        .distinct()
        .count()
        == 1
    )


def test_simplified_boundaries_match_brute_force(spark, small_dir, out_dir):
    valid_ids = {
        row["shape_id"]
        for row in records(stated(small_dir, "geometry_validity"))
        if row["is_valid"]
    }
    expected = []
    for shape in (
        row
        for row in read_input_rows(small_dir, "area_shapes")
        if row["shape_id"] in valid_ids
    ):
        for detail_level, tolerance in {"analysis": 0.001, "display": 0.01}.items():
            simplified, kept_original = brute_force.simplify_outline(
                shape["geom"], tolerance
            )
            vertex_counts = [
                sum(len(vertices) for polygon in geom for vertices in polygon)
                for geom in (shape["geom"], simplified)
            ]
            expected.append(
                (
                    shape["shape_id"],
                    detail_level,
                    *vertex_counts,
                    brute_force.surface_and_centroid(simplified)[0],
                    kept_original,
                )
            )
    assert_same_rows(outlines.simplify_boundaries(spark, small_dir, out_dir), expected)
    assert Workspace(spark, out_dir).read("simplified_shapes").where(
        "geom IS NOT NULL"
    ).count() == len(expected)


def test_repaired_shapes_are_all_valid(spark, data_dir, out_dir):
    report_df = outlines.repair_geometries(spark, data_dir, out_dir)
    assert_same_rows(
        report_df.select("shape_id", "defect"),
        stated(data_dir, "geometry_validity").select([0, 3]),
    )
    assert {
        row.status
        for row in report_df.where("defect IN ('open_ring', 'crossing')").collect()
    } == {"repaired"}
    repaired_df = (
        Workspace(spark, out_dir).read("repaired_shapes").where("status = 'repaired'")
    )
    assert all(
        brute_force.is_valid_outline(row["geom"]) for row in records(repaired_df)
    )


def test_simplify_uses_one_python_worker_per_task(spark):
    simplified_df = geometry.simplify_shapes(
        make_shapes_df(spark, [("plain", [[make_square(0, 0, 2)]]), ("absent", None)]),
        0.1,
    )
    assert get_executed_plan(simplified_df).count("ArrowEvalPython") == 1
    actual = [(row.geom, row.kept_original) for row in simplified_df.collect()]
    assert actual == [([[make_square(0, 0, 2)]], False), (None, False)]
