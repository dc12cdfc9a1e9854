"""Test GeoJSON parsing against the standard library and on production-size geometries. Corrupt files are synthetic."""

import json
import math
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from needmap.functions import coordinates
from needmap.session import create_local_df
from needmap.sources import geojson
from tests.support import assert_same_rows, records, write_inputs

FILES_SCHEMA = "file_id long, provider string, file_text string"
COORDINATE_DEPTHS = {"Polygon": 3, "MultiPolygon": 4}


def make_random_geojson(rng):
    def make_coordinates(depth):
        if rng.random() < 0.015:
            return rng.choice([None, "7", True, [], {}, 5])
        if depth == 0:
            return rng.choice(
                [rng.randrange(-9, 9), rng.uniform(-180, 180), 1e-7, -0.0, 1e22]
            )
        size = rng.choice(
            [2, 2, 3, 4] if depth == 1 else [0, 1, 2, 2, 3, 7 if depth == 2 else 1]
        )
        return [make_coordinates(depth - 1) for _ in range(size)]

    def make_feature():
        geom_type = rng.choice(list(COORDINATE_DEPTHS))
        geometry = {
            "type": geom_type,
            "coordinates": make_coordinates(
                COORDINATE_DEPTHS[geom_type] + rng.choice([0] * 8 + [-1, 1])
            ),
        }
        misleading_properties = {
            "note": '"coordinates": [[[1,2]]] \\ 😀',
            "coordinates": make_coordinates(3),
            "stand-in": [[[1, 0]]],
        }
        return {
            "bbox": make_coordinates(1),
            "properties": {**misleading_properties, "WADMPR": f"a:[{geom_type}]"},
            "geometry": geometry,
        }

    features = [
        make_feature() if rng.random() < 0.9 else make_coordinates(3)
        for _ in range(rng.randrange(4))
    ]
    text = json.dumps(
        {"features": features},
        indent=rng.choice([None, None, "\t"]),
        ensure_ascii=False,
    )
    if rng.random() < 0.4:
        offset = rng.randrange(len(text))
        text = (
            text[:offset]
            + rng.choice(["", ",", "[", "]", '"', "0", "e999", "."])
            + text[offset + 1 :]
        )
    return text


def plain_features(text):
    try:
        features = json.loads(text or "").get("features")
    except (ValueError, AttributeError):
        return None
    return features if isinstance(features, list) else None


def reference_outline(feature):
    def to_2d(value, depth):
        if not isinstance(value, list):
            raise TypeError
        if depth > 1:
            return [to_2d(item, depth - 1) for item in value]
        x, y, *extra_dims = value
        if any(
            type(number) not in (int, float)
            for number in (x, y, *(z for z in extra_dims if z is not None))
        ):
            raise TypeError
        if not math.isfinite(x + y):
            raise ValueError
        return [float(x), float(y)]

    try:
        geom_type = feature["geometry"]["type"]
        coords = feature["geometry"]["coordinates"]
        return to_2d({"Polygon": [coords], "MultiPolygon": coords}[geom_type], 4)
    except (TypeError, ValueError, KeyError):
        return None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    template = '{"features":[{"geometry":{"type":"Polygon",%s}}]}'
    members = [
        r'"coordinates":[[[1,2,null]]]',
        '"coordinates":[[[1,2]]],"coordinates":[[[3,4E+1]]]',
        '"coordinates":[[[1,2]]],[[[3,4]]]',
        '"coordinates":"[[[1,0]]]"',
        '"coordinates":[[[1,2],]]',
        '"coordinates":[[[01,2]]]',
        '"coordinates":[[[1e999,2]]]',
    ]
    edge_cases = [
        None,
        "",
        "[[[1,2]]]",
        '{"features":[]}]',
        '{"features":[[[1,2]]]}',
        '{"features":[[]]}',
        '{"features":[]}',
    ]
    return [
        *edge_cases,
        *(template % text for text in members),
        *(make_random_geojson(rng) for _ in range(700)),
    ]


@pytest.mark.parametrize("vertices_at_once", [1, 3, 4096])
def test_geometries_match_reference_parser_for_any_vertex_batch_size(
    spark, monkeypatch, texts, vertices_at_once
):
    monkeypatch.setattr(coordinates, "VERTICES_AT_ONCE", vertices_at_once)
    expected = []
    for file_id, features in enumerate(map(plain_features, texts)):
        rows = [
            (file_id, True, feature_no, reference_outline(feature))
            for feature_no, feature in enumerate(features or (), 1)
        ]
        expected += rows or [(file_id, features is not None, None, None)]
    actual_df = geojson.read_features(
        create_local_df(
            spark, [(n, "mirror", text) for n, text in enumerate(texts)], FILES_SCHEMA
        )
    )
    assert_same_rows(
        actual_df.select("file_id", "is_readable", "feature_no", "geom"), expected
    )
    assert (
        sum(bool(row[3]) for row in expected) > 200
        and sum(not row[1] for row in expected) > 100
    )


def test_feature_chunks_reassemble_and_round_trip(spark, monkeypatch, texts):
    monkeypatch.setattr(geojson, "PIECE_CHARACTERS", 50)
    valid_texts = {
        n: text
        for n, text in enumerate(texts)
        if plain_features(text) and "e999" not in text
    }
    files_df = create_local_df(
        spark, [(n, "mirror", text) for n, text in valid_texts.items()], FILES_SCHEMA
    )
    lines = {}
    for row in records(geojson.read_feature_chunks(files_df).orderBy("piece_no")):
        assert len(row["text"]) <= 50 and "\n" not in row["text"]
        lines[row["file_id"], row["feature_no"]] = (
            lines.get((row["file_id"], row["feature_no"]), "") + row["text"]
        )
    assert {key: json.loads(line) for key, line in lines.items()} == {
        (n, feature_no): feature if isinstance(feature, dict) else None
        for n, text in valid_texts.items()
        for feature_no, feature in enumerate(plain_features(text), 1)
    }
    rows = [(*key, "mirror", line) for key, line in lines.items()]
    stored_df = create_local_df(
        spark, rows, "file_id long, feature_no int, provider string, feature string"
    )
    reparsed_df = geojson.parse_features(stored_df)
    assert_same_rows(
        reparsed_df, geojson.read_features(files_df).select(reparsed_df.columns)
    )


SMALL_HEAP_SCRIPT = """
import json, sys
from needmap.plans import decoding, outlines
from needmap.session import build_session

spark = build_session("local[2]", {"spark.driver.memory": "1800m", "spark.sql.shuffle.partitions": "2"})
jobs = decoding.read_boundary_features, outlines.boundaries_to_shapes
print(json.dumps([job(spark, sys.argv[1]).first().asDict() for job in jobs]))
"""


def test_56_mb_geometry_is_read_archived_and_validated_with_small_heap(tmp_path):
    circle = (
        110 - 3j + np.exp(1j * np.linspace(0, math.tau, 1_250_000, endpoint=False))
    ).tolist()
    vertices = [[point.real, point.imag, 0.0] for point in (*circle, circle[0])]
    feature = {
        "properties": {"WADMPR": "Bay"},
        "geometry": {"type": "Polygon", "coordinates": [vertices]},
    }
    text = json.dumps({"features": [feature]})
    lookup_tables = {
        "area_list": [(1, "BAY", False)],
        "area_aliases": [],
        "dataset_specs": [],
    }
    data_dir = write_inputs(
        tmp_path, boundary_files=[(1, 1, "mirror", "f", text)], **lookup_tables
    )

    command = [sys.executable, "-c", SMALL_HEAP_SCRIPT, data_dir]
    output = subprocess.run(
        command, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE, check=True
    ).stdout
    feature_row, shape_row = json.loads(output.splitlines()[-1])
    assert len(text) > 56e6 and (
        feature_row["n_vertices"],
        feature_row["min_x"],
        feature_row["max_y"],
    ) == (len(vertices), 109, -2)
    assert (shape_row["outcome"], shape_row["surface"]) == (
        "unchanged",
        pytest.approx(math.pi),
    )
