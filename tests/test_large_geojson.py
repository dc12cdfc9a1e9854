"""Test byte-range reads of GeoJSON feature collections against the standard library parser. All files are synthetic."""

import json
import random

import pyarrow as pa
import pytest

from needmap.errors import SpecificationError
from needmap.kernels.byte_ranges import landmarks, nesting
from needmap.sources.large_geojson import scan_features
from tests.support import records
from tests.test_geojson import make_random_geojson, plain_features, reference_outline

TRIANGLE = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}
NAMES = ["plain", 'a"],[{', "\\" * 700, '\\"', "é😀", ',"features":[']
FEATURES_JSON = ",".join(
    json.dumps({"properties": {"WADMPR": name}, "geometry": TRIANGLE}) for name in NAMES
)
WHITESPACE_PADDING = " " * 900
EDGE_CASE_TEXTS = [
    '{"features":[]}',
    '{"features":null}',
    f'{{"bbox":[0,0,1,1],"features":[{FEATURES_JSON}],"more":[{FEATURES_JSON}]}}',
    f'{{"f\\u0065atures"{WHITESPACE_PADDING}:{WHITESPACE_PADDING}[{FEATURES_JSON}]}}',
    f'{{"features":[{FEATURES_JSON},1],"features":[{FEATURES_JSON}]}}',
    f'{{"features":[{FEATURES_JSON}],"a,\\"features":[1,2]}}',
    f'{{"inner":{{"features":[{FEATURES_JSON}]}}}}',
    f'{{"features":[{FEATURES_JSON},{WHITESPACE_PADDING},{FEATURES_JSON}]}}',
    f'{{"features":[{FEATURES_JSON},]}}',
    f'{{"features":[,{WHITESPACE_PADDING}{FEATURES_JSON}]}}',
    f'{{"features":[{FEATURES_JSON},nul,{FEATURES_JSON}]}}',
    f'{{"features":[{FEATURES_JSON}',
    f'{{"features":[{FEATURES_JSON}]}} and more',
    f"[{FEATURES_JSON}]",
]


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_scan_matches_whole_file_parse_for_any_range_size(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    input_dir = tmp_path / "landed here"
    texts = {
        f"{n} 100%.json": text
        for n, text in enumerate(
            EDGE_CASE_TEXTS + [make_random_geojson(rng) for _ in range(60)]
        )
    }
    input_dir.mkdir()
    for name, text in texts.items():
        (input_dir / name).write_text(text, encoding="utf-8")
    rows = records(
        scan_features(spark, str(input_dir), "mirror", range_bytes=range_bytes).orderBy(
            "feature_no"
        )
    )
    for name, text in texts.items():
        features = plain_features(text)
        expected = [
            (True, feature_no, reference_outline(feature))
            for feature_no, feature in enumerate(features or [], 1)
        ]
        actual = [
            (row["is_readable"], row["feature_no"], row["geom"])
            for row in rows
            if row["file_name"] == name
        ]
        assert actual == (expected or [(features is not None, None, None)]), text


def test_trailing_crs_applies_to_all_chunks_and_invalid_utf8_rejects_file(
    spark, tmp_path
):
    content = f'{{"features":[{FEATURES_JSON}],"crs":{{"type":"name","properties":{{"name":"EPSG:3857"}}}}}}'.encode()
    (tmp_path / "sound.geojson").write_bytes(content)
    (tmp_path / "garbled.geojson").write_bytes(content.replace(b"plain", b"pl\xffin"))
    (tmp_path / "empty.geojson").write_bytes(b"")
    (tmp_path / "other.txt").write_bytes(content)
    features_df = scan_features(
        spark, str(tmp_path), "mirror", "*.geojson", 50
    ).orderBy("feature_no")
    rows = [
        (row["file_name"], row["area_name"], row["crs"]) for row in records(features_df)
    ]
    assert rows == [
        ("garbled.geojson", None, None),
        *(("sound.geojson", name, "EPSG:3857") for name in NAMES),
    ]


def test_range_can_start_at_any_byte_offset():
    content = f'{{"bbox":[0,1],"features" : [{FEATURES_JSON},7]}}'.encode()
    stream = pa.BufferReader(content)
    offsets = (content.index(b" [") + 1, len(content) - 2, len(content) - 4)
    for start in range(1, len(content)):
        n_quotes, depth, _ = nesting(stream, 0, start)
        expected = tuple(offset if offset >= start else None for offset in offsets)
        assert (
            landmarks(stream, start, len(content), n_quotes % 2 == 1, depth) == expected
        )


def test_empty_directory_returns_no_rows_and_zero_range_size_raises(spark, tmp_path):
    assert scan_features(spark, str(tmp_path), "mirror").isEmpty()
    with pytest.raises(SpecificationError):
        scan_features(spark, str(tmp_path), "mirror", range_bytes=0)
