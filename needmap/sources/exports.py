"""Parsers for files that offices export manually: CSV with varying headers, or JSON records with any schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from needmap.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    unquoted,
)
from needmap.functions.labels import first_matching_label
from needmap.functions.text import digits_as_int, is_blank, plain_decimal, trimmed
from needmap.kernels.batches import slices
from needmap.kernels.json_leaves import record_leaves
from needmap.operators.datasets import Datasets
from needmap.operators.frames import with_column_once

# Lowercase substrings used to identify an export's columns from its header.
NAME_HEADERS = ("prov",)
RATE_HEADERS = ("stunting", "persen", "%", "value", "measure")
YEAR_HEADERS = ("tahun", "year")

# Approximate amount of JSON to flatten at once. As Python objects, the leaves take many times the size of the text.
JSON_BYTES_PER_BATCH = 1 << 17

_DOCUMENT_SCHEMA = """
    n_records int,
    leaves array<struct<record_no int, field_path string, json_type string, text_value string, number_value double>>"""


def is_csv() -> Column:
    return F.col("file_name").endswith(".csv")


def is_json() -> Column:
    return F.col("file_name").endswith(".json")


def parse_csv_records(exports: DataFrame) -> DataFrame:
    """Parse the area name, year and rate of each valid record in the CSV exports. Accepts rates such as ``22,9%``."""
    files = with_column_once(
        exports.where(is_csv()), "records", split_csv_records("file_text")
    )
    header = F.transform(parse_csv_header("records"), F.lower)
    header_keywords = {
        "name_at": NAME_HEADERS,
        "rate_at": RATE_HEADERS,
        "year_at": YEAR_HEADERS,
    }
    indexes = F.struct(
        *(
            _find_header_index("header", keywords).alias(name)
            for name, keywords in header_keywords.items()
        )
    )
    records = (
        with_column_once(files, "header", header)
        .select("export_id", "records", F.inline(F.array(indexes)))
        .where("name_at >= 0 AND rate_at >= 0")
        .select(
            "export_id",
            *header_keywords,
            F.posexplode("records").alias("record_no", "record"),
        )
        .where("record_no > 0")
    )
    name, rate, year = (
        unquoted(F.get("fields", F.col(index_col))) for index_col in header_keywords
    )
    values = F.struct(
        name.alias("area_name"),
        digits_as_int(trimmed(year)).alias("ref_year"),
        plain_decimal(F.translate(rate, ",%", ".")).alias("stunting_rate"),
    )
    return (
        with_column_once(records, "fields", split_csv_fields("record"))
        .select("export_id", "record_no", F.inline(F.array(values)))
        .where("area_name != '' AND stunting_rate IS NOT NULL")
    )


def parse_json_document(text: Column) -> Column:
    """Parse a JSON export into a struct of ``n_records`` and flattened ``leaves``, or null if the JSON is invalid."""
    schema = StructType.fromDDL(_DOCUMENT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def flatten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slices(
                pc.binary_length(texts).fill_null(0).to_numpy(), JSON_BYTES_PER_BATCH
            ):
                yield pa.array(
                    [record_leaves(text) for text in texts[batch_slice].to_pylist()],
                    arrow_type,
                )

    return flatten.asNondeterministic()(text)


def parse_json_exports(exports: DataFrame) -> DataFrame:
    """Filter to the JSON exports and parse each into a ``document`` column."""
    return exports.where(is_json()).select(
        "export_id",
        "file_name",
        parse_json_document(F.col("file_text")).alias("document"),
    )


def check_schemas(exports: DataFrame, specs: Datasets) -> DataFrame:
    """Parse each export by file extension and check that it has its dataset's required columns and is not empty."""
    files = specs.attach(exports, "required_columns", how="left")
    files = files.withColumn(
        "document", parse_json_document(F.when(is_json(), F.col("file_text")))
    )
    files = with_column_once(
        files, "records", F.when(is_csv(), split_csv_records("file_text"))
    )
    actual_cols = F.coalesce(
        parse_csv_header("records"),
        F.array_distinct("document.leaves.field_path"),
        F.array(),
    )
    missing_cols = F.filter(
        F.array_compact("required_columns"),
        lambda name: ~F.array_contains("found", name),
    )
    outcome = first_matching_label(
        {
            "unknown_format": ~(is_csv() | is_json()),
            "unreadable": is_blank("file_text") | (is_json() & F.isnull("document")),
            "no_contract": F.isnull("required_columns"),
            "missing_columns": F.size("absent") > 0,
            "empty": F.coalesce("document.n_records", F.size("records") - 1) <= 0,
        },
        otherwise="passed",
    )
    checked = (
        with_column_once(files, "found", actual_cols)
        .withColumn("absent", missing_cols)
        .withColumn("outcome", outcome)
    )
    missing_names = F.when(
        F.col("outcome") == "missing_columns", F.array_join("absent", ",")
    )
    return checked.select(
        "export_id", "dataset", "outcome", missing_names.alias("missing_columns")
    )


def _find_header_index(header_col: str, keywords: Sequence[str]) -> Column:
    """Return the 0-based index of the first column name containing any of ``keywords``, or -1 if there is none."""
    pattern = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    return (
        F.array_position(
            F.transform(header_col, lambda name: name.rlike(pattern)), True
        ).cast("int")
        - 1
    )
