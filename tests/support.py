"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needmap.plans import sql
from needmap.session import create_local_df
from needmap.sources.tables import SCHEMAS, table_path

CUBE_SPEC = {
    "dataset": "poverty",
    "table_id": "7",
    "turvar": "1",
    "turtahun": "0",
    "top_level_only": True,
}


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return records(pq.read_table(table_path(data_dir, name)))


def write_table(path: Path | str, name: str, rows: Iterable[dict | Sequence]) -> None:
    """Write rows to Parquet using the schema of input table ``name``. Missing fields are written as null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_inputs(base_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    for name, rows in tables.items():
        write_table(table_path(base_dir / "inputs", name), name, rows)
    return str(base_dir / "inputs")


def read_published_csv(out_dir: str, name: str) -> list[dict]:
    """Read the latest version of a table published as CSV, preserving file order."""
    part_files = sorted(max(Path(out_dir, name).iterdir()).glob("*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def make_response_rows(endpoint: str, *bodies: object) -> list[tuple]:
    """Build ``api_responses`` rows, serialising any body other than a string or None as JSON."""
    texts = (
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    )
    return [(i, 1, endpoint, "poverty", None, text) for i, text in enumerate(texts)]


def exports(*files: tuple[str, str | None]) -> list[tuple]:
    """Build ``export_files`` rows from (file name, text) pairs."""
    return [(i, 1, "poverty", name, None, text) for i, (name, text) in enumerate(files)]


def ring(*coordinates: float) -> list[list[float]]:
    """Build a closed ring from the flat coordinates x0, y0, x1, y1, ..."""
    vertices = [
        [float(x), float(y)] for x, y in zip(coordinates[::2], coordinates[1::2])
    ]
    return [*vertices, vertices[0]]


def make_square(x: float, y: float, side: float) -> list[list[float]]:
    return ring(x, y, x + side, y, x + side, y + side, x, y + side)


def make_shapes_df(
    spark: SparkSession, named_geoms: Iterable[tuple[str | None, list | None]]
) -> DataFrame:
    rows = [
        (shape_id, name, None, geom)
        for shape_id, (name, geom) in enumerate(named_geoms)
    ]
    return create_local_df(spark, rows, SCHEMAS["area_shapes"])


@cache
def stated(data_dir: str, name: str) -> pa.Table:
    """Run the library's reference SQL query ``name`` in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            if (path := Path(table_path(data_dir, table_name))).exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(sql.build_query(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_within_sampling_error(found: Sequence[float], expected: np.ndarray) -> None:
    """Assert that at least 99% of p-values from 999 draws are within four standard errors of their limiting values."""
    tolerance = 0.005 + 4 * np.sqrt(expected * (2 - expected) / 999)
    assert np.mean(np.abs(np.array(found) - expected) <= tolerance) >= 0.99


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame | pa.Table):
        rows = records(rows)
    normalised_rows = [
        tuple(map(_to_utc, row.values() if isinstance(row, dict) else row))
        for row in rows
    ]

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
        return non_floats, [round(cell, 9) for cell in row if isinstance(cell, float)]

    return sorted(normalised_rows, key=sort_key)


def _to_utc(cell: object) -> object:
    return cell.astimezone(UTC) if isinstance(cell, datetime) else cell


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-12)
    return found == wanted
