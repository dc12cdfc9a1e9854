"""Tests for parsing API responses, exports, sheets and GeoJSON. All inputs, including malformed ones, are synthetic."""

import csv
import io
import json
import random
import sys

from pyspark.sql import functions as F

from needmap.functions.csv_text import split_csv_fields, split_csv_records, unquoted
from needmap.kernels.json_leaves import record_leaves
from needmap.plans import decoding
from needmap.session import create_local_df
from needmap.sources.exports import parse_json_document, parse_csv_records
from needmap.sources.files import read_text_files
from needmap.sources.tables import read_table
from needmap.sources.workspace import Workspace
from tests.support import (
    CUBE_SPEC,
    assert_same_rows,
    exports,
    read_published_csv,
    make_response_rows,
    write_inputs,
)

BYTE_ORDER_MARK = chr(0xFEFF)


def test_only_valid_json_objects_with_status_ok_are_accepted(spark, tmp_path, out_dir):
    unreadable = [
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        '[{"status":"OK"}]',
        "<html>",
        '{"status":"OK"',
        '{"status":"OK"} x',
    ]
    unreadable += [
        '{"status":"OK"}]',
        '{"status":"OK"},{}',
        "{'status':'OK'}",
        '{"status":"OK","a":NaN}',
    ]
    unreadable += [
        '{"status":"OK","a":[1,]}',
        '{"status":"OK","message":"cut',
        '{"status":"OK","message":tru}',
    ]
    unreadable += [
        '{"status":"OK"},{"needmap_end_of_text":true}' + suffix for suffix in ("", "]")
    ]
    cases = {
        '{"status":"OK","message":{"a":1,"a":2}}': ("accepted", "OK", None),
        '{"status":"\'OK","message":"\\":"}': ("rejected", "'OK", '":'),
        ' {"a":{"status":"Error"},"status":"O\\u004b"}\n': ("accepted", "OK", None),
        '{"status":"Error","status":"OK","message":["no text"]}': (
            "accepted",
            "OK",
            None,
        ),
        '{"status":"ok","message":"busy"}': ("rejected", "ok", "busy"),
        '{"status":200,"a":{"status":"OK"}}': ("rejected", None, None),
        "{}": ("rejected", None, None),
        **dict.fromkeys(unreadable, ("unreadable", None, None)),
    }
    data_dir = write_inputs(
        tmp_path, api_responses=make_response_rows("data", *cases) * 2
    )
    expected = [
        (response_id, 1, "data", 2, *outcome)
        for response_id, outcome in enumerate(cases.values())
    ]
    assert_same_rows(decoding.response_status_split(spark, data_dir, out_dir), expected)
    unreadable_df = (
        Workspace(spark, out_dir).read("replies").where("outcome = 'unreadable'")
    )
    assert_same_rows(unreadable_df.select("body"), zip(unreadable))


def test_period_lists_and_catalogs_skip_invalid_records(spark, tmp_path):
    def make_page(*entries):
        return {"status": "OK", "data": [{"page": 1}, list(entries)]}

    ids = [9, 100, "999", 10.5, None, 10, 100, True, 10**30]
    period_responses = make_response_rows(
        "periods",
        make_page(*({"th_id": id_} for id_ in ids), 7),
        make_page({"th_id": 5}),
        make_page(),
        {"status": "OK"},
    )
    result_df = decoding.latest_period_range(
        spark, write_inputs(tmp_path / "periods", api_responses=period_responses)
    )
    assert_same_rows(
        result_df.drop("office_id", "dataset"),
        [(0, 3, "10:100"), (1, 1, "5"), (2, 0, None), (3, 0, None)],
    )

    variables = make_page(
        {"var_id": 1, "title": "POVERTY (a.b)", "unit": ""},
        {"var_id": 2, "title": "axb"},
        {},
        "poverty",
    )
    data_dir = write_inputs(
        tmp_path,
        api_responses=make_response_rows(
            "catalog", variables, variables, {"status": "OK", "data": ""}
        ),
    )
    assert_same_rows(
        decoding.catalog_search(spark, data_dir, term="A.B"),
        [(1, 1, None, None, "", "POVERTY (a.b)")],
    )
    assert decoding.catalog_variables(spark, data_dir).count() == 3


def test_csv_splitting_matches_stdlib_reader(spark):
    tokens = ["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(2000)]
    texts.append('"' + 'long, "" field\n' * 8000 + '",b')
    fields = F.transform(
        split_csv_records("text"),
        lambda record: F.transform(split_csv_fields(record), unquoted),
    )
    for text, actual in (
        create_local_df(spark, zip(texts), "text string")
        .select("text", fields)
        .collect()
    ):
        assert actual == [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ], repr(text)


def test_tidy_export_parsing_detects_columns_and_cleans_numbers(spark, tmp_path):
    lines = [
        f'{BYTE_ORDER_MARK}"Nama PROVINSI",Note,"Share, %",Value,Tahun',
        '" A, ""B""","two\nlines"," 22,9% ",1, 2024',
    ]
    lines += ["", ",,5,,2024", "C,,n/a", "D,,7", "D,,7,,2024.0,surplus"]
    files = exports(
        ("a.csv", "\r\n".join(lines)),
        ("b.CSV", "prov,value\nA,1"),
        ("c.csv", "name,value\nA,1"),
        ("d.csv", None),
    )
    assert_same_rows(
        decoding.parse_tidy_exports(spark, write_inputs(tmp_path, export_files=files)),
        [(0, 1, ' A, "B"', 2024, 22.9), (0, 4, "D", None, 7.0), (0, 5, "D", None, 7.0)],
    )


def test_raw_files_are_parsed_like_ingested_exports(spark, tmp_path):
    (tmp_path / "office").mkdir()
    for name, content in {
        "office/a.csv": "prov,%\nÎle,3\n".encode(),
        "b.csv": b"prov,%\n\xff,1",
        "c.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    files_df = read_text_files(spark, str(tmp_path), "export_id", "*.csv")
    assert_same_rows(
        files_df.selectExpr("file_name", "file_text IS NULL"),
        [("a.csv", False), ("b.csv", True)],
    )
    assert_same_rows(
        parse_csv_records(files_df).drop("export_id"), [(1, "Île", None, 3.0)]
    )


def test_json_records_are_flattened_to_any_depth(spark, tmp_path, out_dir):
    nested_json = '{"k":' * 1200 + "true" + "}" * 1200
    mixed_json = '[{"a.b":0,"a":{"b":1,"c":{}},"a.b":"\\u00e9\\ud800","L":[{"x":1}]},3,{"n":null,"f":-1e2}]'
    files = exports(
        ("a.json", mixed_json),
        ("b.json", nested_json),
        ("c.json", "5"),
        ("d.json", '[{"a":NaN}]'),
        ("e.json", None),
    )
    assert_same_rows(
        decoding.flatten_json_records(
            spark, write_inputs(tmp_path, export_files=files), out_dir
        ),
        [
            (0, 1, "a.b", "string", "é?", None),
            (0, 1, "L", "array", None, None),
            (0, 3, "n", "null", None, None),
            (0, 3, "f", "number", None, -100.0),
            (1, 1, ".".join("k" * 1200), "boolean", "true", None),
        ],
    )
    report_df = Workspace(spark, out_dir).read("reports/unreadable_json", form="csv")
    assert_same_rows(report_df, [("3", "d.json"), ("4", "e.json")])


def test_export_schema_check_returns_first_matching_outcome(spark, tmp_path):
    cases = {
        ("a.txt", None): ("unknown_format", None),
        ("a.csv", " \n"): ("unreadable", None),
        ("a.json", '[{"year":1}'): ("unreadable", None),
        ("a.csv", "Year,x\n1,2"): ("missing_columns", "year,a.b"),
        ("a.json", "[]"): ("missing_columns", "year,a.b"),
        ("a.csv", 'a.b,"year"\n\n'): ("empty", None),
        ("a.csv", f"{BYTE_ORDER_MARK}a.b,year,extra\n1"): ("passed", None),
        ("a.json", '[{"year":null},{"a":{"b":[]}}]'): ("passed", None),
    }
    files = [*exports(*cases), (len(cases), 1, "other", "a.csv", None, "x\n1")]
    specs = [{"dataset": "poverty", "required_columns": ["year", None, "a.b"]}]
    result_df = decoding.check_export_schemas(
        spark, write_inputs(tmp_path, export_files=files, dataset_specs=specs)
    )
    outcomes = [*cases.values(), ("no_contract", None)]
    assert_same_rows(
        result_df.drop("dataset"),
        [(export_id, *outcome) for export_id, outcome in enumerate(outcomes)],
    )


def test_crosstab_unpivot_requires_header_and_year(spark, tmp_path):
    sheets = [
        [
            ["1999"],
            ["TAHUN", "Kind", "A", "B ", None],
            ["*", "low", "1.00005", " ", "2"],
            ["2025.7", None, "3", "4", "5"],
        ],
        [["Year", "Kind", "A"], ["2025", "low", "1"]],
        [["Tahun", "Kind", "A"], [None, "low", "1"]],
    ]
    cells = [
        (sheet_id, 1, row_no, col_no, text)
        for sheet_id, rows in enumerate(sheets)
        for row_no, row in enumerate(rows, 1)
        for col_no, text in enumerate(row, 1)
    ]
    assert_same_rows(
        decoding.unpivot_crosstabs(spark, write_inputs(tmp_path, sheet_cells=cells)),
        [
            (0, 3, 3, "A", 2025, 1.0, "low", True),
            (0, 3, 5, None, 2025, 2.0, "low", False),
            (0, 4, 3, "A", 2025, 3.0, None, True),
            (0, 4, 4, "B ", 2025, 4.0, None, False),
            (0, 4, 5, None, 2025, 5.0, None, False),
        ],
    )


def test_features_use_first_matching_name_and_only_valid_coordinates(
    spark, tmp_path, out_dir
):
    def make_feature(geometry_type, coordinates, **properties):
        return {
            "geometry": geometry_type
            and {"coordinates": coordinates, "type": geometry_type},
            "properties": properties,
        }

    triangle = [[0, 0, 9], [2, 0.5, 9], [-1, 3, 9], [0, 0, 9]]
    features = [
        make_feature("Polygon", [triangle], z_PROV="First", a_nama="Second"),
        make_feature(
            "MultiPolygon", [[triangle, triangle], [triangle]], prov=7, nama="Too late"
        ),
        make_feature("Polygon", [[triangle]], nama="Too deep"),
        make_feature("Polygon", [[[0, "1"], *triangle]], nama="Text"),
        make_feature("Polygon", [[[0], *triangle]], nama="Short"),
        make_feature("Point", [1, 2], nama="Point"),
        make_feature(None, None),
        None,
    ]
    collections = [
        ("manual", {"features": features, "crs": {"properties": {"name": "local"}}}),
        (
            "mirror",
            {
                "crs": "odd",
                "features": [make_feature(None, None, wadmpr="Lower", WADMPR="Exact")],
            },
        ),
        (
            "coarse",
            {
                "features": [
                    make_feature(None, None, NAME_10="Longer", Provinsi="Any case")
                ]
            },
        ),
        ("coarse", {"features": {}}),
        ("coarse", {"features": []}),
    ]
    files = [
        (file_id, 1, provider, "f", json.dumps(content))
        for file_id, (provider, content) in enumerate(collections)
    ]
    null_stats = [None] * 7
    assert_same_rows(
        decoding.read_boundary_features(
            spark, write_inputs(tmp_path, boundary_files=files), out_dir
        ),
        [
            (0, 1, "First", "local", "Polygon", 1, 1, 4, -1.0, 0.0, 2.0, 3.0),
            (0, 2, None, "local", "MultiPolygon", 2, 3, 12, -1.0, 0.0, 2.0, 3.0),
            (0, 3, "Too deep", "local", "Polygon", *null_stats),
            (0, 4, "Text", "local", "Polygon", *null_stats),
            (0, 5, "Short", "local", "Polygon", *null_stats),
            (0, 6, "Point", "local", "Point", *null_stats),
            (0, 7, None, "local", None, *null_stats),
            (0, 8, None, "local", None, *null_stats),
            (1, 1, "Exact", "EPSG:4326", None, *null_stats),
            (2, 1, "Any case", "EPSG:4326", None, *null_stats),
        ],
    )
    workspace = Workspace(spark, out_dir)
    geometry = (
        workspace.read("boundary_features").where("area_name = 'First'").first().geom
    )
    assert geometry == [[[vertex[:2] for vertex in triangle]]]
    problem_counts_df = (
        workspace.read("reports/boundary_problems", form="csv")
        .groupBy("problem")
        .count()
    )
    assert_same_rows(problem_counts_df, [("unreadable", 1), ("no_name", 3)])


def test_duplicate_keys_decode_consistently_across_cube_sizes(spark, tmp_path):
    def make_cube(n_extra_cells):
        extra_cells = "".join(f'"x{i}":0,' for i in range(n_extra_cells))
        dimensions = '"vervar":[{"val":"a\\"","label":"X","label":"A"}],"tahun":[{"val":1,"label":2024}]'
        return f'{{"status":"OK",{dimensions},"datacontent":{{"a\\"7110":0,{extra_cells}"a\\"7110":1,"a?7110":2}}}}'

    specs = [{**CUBE_SPEC, "top_level_only": False}]
    data_dir = write_inputs(
        tmp_path,
        api_responses=make_response_rows("data", *map(make_cube, (0, 1, 20_000))),
        dataset_specs=specs,
    )
    result_df = decoding.decode_stat_cubes(spark, data_dir).select(
        "area_name", "ref_year", "reading"
    )
    assert_same_rows(result_df, [("A", 2024, 1.0)] * 3)


def test_duplicate_keys_do_not_drop_records_and_ids_are_not_rounded(
    spark, tmp_path, out_dir
):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    record = '{"th_id":1,"th_id":2,"var_id":12.7,"sub_id":true,"unit":5,"title":"a","title":"poverty"}'
    body = f'{{"status":"OK","data":[{{"page":1,"page":1}},[{record}]]}}'
    data_dir = write_inputs(
        tmp_path,
        api_responses=make_response_rows("periods", body)
        + make_response_rows("catalog", body, "<html>"),
    )
    assert_same_rows(
        decoding.latest_period_range(spark, data_dir).select(
            "n_periods", "period_range"
        ),
        [(1, "2")],
    )
    assert_same_rows(
        decoding.catalog_search(spark, data_dir, out_dir),
        [(1, None, None, None, "5", "poverty")],
    )
    assert_same_rows(
        read_published_csv(out_dir, "reports/catalog_failures"),
        [("1", "1", "unreadable")],
    )


def test_double_encoded_json_is_not_parsed(spark, tmp_path):
    rings = [[[0, 0], [1, 0], [0, 1], [0, 0]]]
    valid_feature = {"geometry": {"type": "Polygon", "coordinates": rings}}
    encoded_features = [
        json.dumps(valid_feature),
        {"geometry": json.dumps(valid_feature["geometry"])},
    ]
    encoded_features.append(
        {"geometry": {"type": "Polygon", "coordinates": json.dumps(rings)}}
    )
    collections = [
        {"features": json.dumps([valid_feature])},
        {"features": [valid_feature, *encoded_features]},
    ]
    files = [
        (file_id, 1, "coarse", "f", json.dumps(content))
        for file_id, content in enumerate(collections)
    ]
    result_df = decoding.read_boundary_features(
        spark, write_inputs(tmp_path, boundary_files=files)
    )
    assert_same_rows(
        result_df.select("file_id", "feature_no", "n_vertices"),
        [(1, 1, 4), *((1, n, None) for n in (2, 3, 4))],
    )


def test_json_export_batch_is_parsed_with_bounded_memory(spark, monkeypatch):
    allocated_blocks = []

    def parse_with_memory_check(text):
        allocated_blocks.append(sys.getallocatedblocks())
        if allocated_blocks[-1] - allocated_blocks[0] > 150_000:
            raise MemoryError(
                f"the leaves of {len(allocated_blocks)} files are held at once"
            )
        return record_leaves(text)

    monkeypatch.setattr(
        "needmap.sources.exports.record_leaves", parse_with_memory_check
    )
    texts = [
        json.dumps([{"file": export_id, "survey": {"year": 2020}}] * 100)
        for export_id in range(1000)
    ]
    files_df = create_local_df(
        spark, enumerate([*texts, None, "[1"]), "export_id int, file_text string"
    ).coalesce(1)
    documents_df = files_df.select(
        "export_id", parse_json_document(F.col("file_text")).alias("document")
    )
    result_df = documents_df.selectExpr(
        "export_id",
        "document.n_records",
        "array_size(document.leaves)",
        "array_min(document.leaves.number_value)",
    )
    unreadable = [(export_id, None, None, None) for export_id in (1000, 1001)]
    assert_same_rows(
        result_df,
        [(export_id, 100, 200, float(export_id)) for export_id in range(1000)]
        + unreadable,
    )
