"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.functions.numeric import finite
from needmap.functions.outlines import GEOMETRY_TYPE
from needmap.operators.datasets import Datasets
from needmap.session import core_count
from needmap.specs import MEASURES

SCHEMAS = {
    "dataset_specs": """
        dataset string, display_name string, unit string, source_name string, table_id string, turvar string,
        turtahun string, top_level_only boolean, value_column string, required_columns array<string>,
        min_areas int, max_areas int, min_year int, max_year int, min_value double, max_value double""",
    "area_list": "area_code bigint, raw_name string, is_total boolean",
    "area_aliases": "alias_name string, area string",
    "area_hierarchy": "area string, office_id bigint, region_name string, parent_area string, legal_basis string",
    "api_responses": """
        response_id bigint, office_id bigint, endpoint string, dataset string, fetched_at timestamp, body string""",
    "export_files": """
        export_id bigint, office_id bigint, dataset string, file_name string, landed_at timestamp, file_text string""",
    "sheet_cells": "sheet_id bigint, office_id bigint, row_no int, col_no int, cell_text string",
    "boundary_files": "file_id bigint, office_id bigint, provider string, file_name string, file_text string",
    "manifest_entries": """
        entry_id bigint, office_id bigint, dataset string, dataset_version string, source_name string,
        source_url string, file_path string, fetched_at timestamp, sha256 string, logged_rows bigint,
        logged_columns bigint, file_size_bytes bigint, fetch_status string, validation_status string""",
    "indicator_rows": """
        row_id bigint, entry_id bigint, dataset string, area_name string, ref_year int, raw_value string,
        category string""",
    "area_indicators": """
        area string, poverty_rate double, poverty_rate_year int, ipm double, ipm_year int, population double,
        population_year int, participation_rate double, participation_rate_year int, expenditure_per_capita double,
        expenditure_per_capita_year int, stunting_rate double, stunting_category string, stunting_rate_year int""",
    "area_shapes": f"shape_id bigint, area string, crs string, geom {GEOMETRY_TYPE}",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    return Datasets.of(read_table(spark, data_dir, "dataset_specs"))


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files. A declared schema would mask missing columns as nulls."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *unique_key: str
) -> DataFrame:
    """Read a table that is far more expensive to process than to scan, such as one of file contents or geometries.

    If the scan has at most half as many partitions as there are cores, repartition to one per core. Larger tables keep
    their partitioning.
    """
    df = read_table(spark, data_dir, name)
    n_cores = core_count(spark)
    return (
        df
        if df.rdd.getNumPartitions() > n_cores // 2
        else df.repartition(n_cores, *unique_key)
    )


def read_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``area_indicators``, replacing NaN and infinite values with null."""
    return read_wide_files(spark, table_path(data_dir, "area_indicators"))


def read_wide_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_wide_table``, but read a table with the same schema from any path."""
    df = spark.read.schema(SCHEMAS["area_indicators"]).parquet(path)
    return df.withColumns({name: finite(name) for name in MEASURES})


def fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    files_df = spark.read.format("binaryFile").load(
        [table_path(data_dir, name) for name in table_names], recursiveFileLookup=True
    )
    summary = files_df.agg(
        F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).collect()[0]
    return digest(*summary)


def digest(*parts: object) -> str:
    """Return the SHA-256 hex digest of the ``repr`` of ``parts``, such as specifications and other digests."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()
