"""Test reading archived lines and the related steps whose cost scales with the line count."""

import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from needmap.functions import json_text
from needmap.operators.cleaning import find_uncovered_areas
from needmap.session import create_local_df
from needmap.sources import archive
from needmap.sources.tables import SCHEMAS
from needmap.sources.workspace import Workspace
from tests.support import assert_same_rows, get_executed_plan


def collect_input_columns(plan, *node_names):
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    input_columns = [
        child.schema().fieldNames()
        for child in children
        if plan.nodeName() in node_names
    ]
    return set().union(
        *input_columns,
        *(collect_input_columns(child, *node_names) for child in children),
    )


def test_row_ids_are_sequential_across_chunks_and_files_without_sorting(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(archive, "PIECE_BYTES", 32)
    monkeypatch.setattr(archive, "FILES_PER_SECTION", 2, raising=False)
    Path(out_dir).mkdir()
    entries, expected = [], []
    for office_id, n_lines in enumerate([3, 0, 40, 1, 7]):
        names = [f"area\n{office_id}, {i}" for i in range(n_lines)]
        content = (
            "province,year,rate\n" + "".join(f'"{name}",2024,1.5\n' for name in names)
        ).encode()
        Path(out_dir, f"{office_id}.csv").write_bytes(content)
        base_entry = {
            "entry_id": 9 - office_id,
            "office_id": office_id,
            "dataset": "poverty",
            "file_path": f"{office_id}.csv",
        }
        checksum = hashlib.sha256(content).hexdigest()
        entries.append(
            base_entry
            | {"source_url": archive.ARCHIVED_SOURCE_PREFIX, "sha256": checksum}
        )
        expected += [
            (9 - office_id, "poverty", name, 2024, "1.5", None) for name in names
        ]
    manifest_df = create_local_df(spark, entries, SCHEMAS["manifest_entries"])
    lines_df = archive.Archive(Workspace(spark, out_dir)).read_lines(manifest_df, 100)
    assert_same_rows(
        lines_df, [(row_id, *line) for row_id, line in enumerate(expected, 100)]
    )
    assert "pos" not in collect_input_columns(
        lines_df._jdf.queryExecution().optimizedPlan(), "Window", "Join", "Sort"
    )
    assert "ShuffledHashJoin [file_no" in get_executed_plan(lines_df)


def test_finds_uncovered_areas_for_any_number_of_datasets(spark):
    datasets = [f"set {i}" for i in range(130)]
    names = ["whole", "patchy", "absent", None]
    covered_pairs = [(dataset, "whole") for dataset in datasets] + [
        (dataset, "patchy") for dataset in datasets[::3]
    ]
    unmatched_pairs = [
        ("unlisted", "absent"),
        (None, "absent"),
        ("set 0", None),
        ("set 0", "elsewhere"),
    ]
    covered_df = create_local_df(
        spark, covered_pairs * 2 + unmatched_pairs, "dataset string, area string"
    )
    areas_df = create_local_df(spark, zip(names), "area string")
    expected = {(dataset, name) for dataset in datasets for name in names} - set(
        covered_pairs
    )
    assert_same_rows(find_uncovered_areas(covered_df, areas_df, datasets), expected)
    assert find_uncovered_areas(covered_df, areas_df, []).isEmpty()


def test_parse_json_records_matches_per_element_parsing(spark):
    # Synthetic JSON; most values are deliberately not arrays of objects.
    edge_cases = [
        "7",
        '""',
        '"x"',
        "null",
        "[]",
        '[{"val":2}]',
        "{}",
        '{"val":1,"val":[1.50]}',
        "true",
    ]
    texts = (
        [
            f'[{{"val":1e2,"label":"a"}},{element},{{"label":null}}]'
            for element in edge_cases
        ]
        + edge_cases
        + [None]
    )
    json_col = json_text.tag_json("text")
    per_element_col = F.transform(
        json_text.json_elements(json_col),
        lambda x: json_text.parse_json_fields(x, "val", "label"),
    )
    df = create_local_df(spark, zip(texts), "text string")
    for actual, expected in df.select(
        json_text.parse_json_records(json_col, "val", "label"), per_element_col
    ).collect():
        assert actual == expected
