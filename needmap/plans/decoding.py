"""Jobs that parse raw API responses, exports, spreadsheets and GeoJSON into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.functions.labels import first_matching_label
from needmap.session import materialize
from needmap.sources import exports, geojson, replies, sheets
from needmap.sources.tables import read_datasets, read_repartitioned, read_table
from needmap.sources.workspace import Workspace


def response_status_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify API responses by outcome, detecting errors reported in the body of a successful call.

    Publishes ``replies`` partitioned by outcome, retaining the bodies of rejected and unreadable responses.
    """
    classified_df = replies.classify_replies(
        read_repartitioned(spark, data_dir, "api_responses")
    )
    stored_df = Workspace(spark, out_dir).store(
        "replies", classified_df, folders=["outcome"]
    )
    return stored_df.select(
        "response_id",
        "office_id",
        "endpoint",
        "n_deliveries",
        "outcome",
        "reply_status",
        "reply_message",
    )


def decode_stat_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each accepted data cube into rows of area, year and value for its dataset's configured series."""
    responses_df = read_table(spark, data_dir, "api_responses")
    cells_df = replies.decode_cubes(responses_df, read_datasets(spark, data_dir))
    return cells_df.select(
        "response_id",
        "area_no",
        "period_id",
        "office_id",
        "dataset",
        "area_name",
        "ref_year",
        "reading",
        "non_numeric",
    )


def latest_period_range(
    spark: SparkSession, data_dir: str, *, n_periods: int = 3
) -> DataFrame:
    """Compute the request range covering the latest ``n_periods`` periods in each period list."""
    return replies.newest_periods(
        read_table(spark, data_dir, "api_responses"), n_periods
    )


def catalog_variables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    term: str | None = None,
) -> DataFrame:
    """List the variables in the offices' catalogues, optionally filtered to titles containing ``term``.

    Pages that were not accepted are published as ``reports/catalog_failures``.
    """
    pages_df = materialize(
        replies.catalog_pages(read_table(spark, data_dir, "api_responses"))
    )
    failed_df = pages_df.where("outcome != 'accepted'").drop("variables").distinct()
    Workspace(spark, out_dir).publish("reports/catalog_failures", failed_df, "csv")
    return replies.catalog_variables(pages_df, term)


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    term: str | None = "poverty",
) -> DataFrame:
    """Search catalogue variable titles for ``term``, which defaults to "poverty"."""
    return catalog_variables(spark, data_dir, out_dir, term=term)


def parse_tidy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports with varying headers and number formats into one table of name, year and rate."""
    return exports.parse_csv_records(
        read_repartitioned(spark, data_dir, "export_files")
    )


def flatten_json_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten JSON exports of any schema into one row per record and dot-separated field path.

    Files that are not valid JSON are published as ``reports/unreadable_json``.
    """
    documents_df = materialize(
        exports.parse_json_exports(read_repartitioned(spark, data_dir, "export_files"))
    )
    malformed_df = documents_df.where("document IS NULL").drop("document")
    Workspace(spark, out_dir).publish("reports/unreadable_json", malformed_df, "csv")
    return documents_df.select("export_id", F.inline("document.leaves"))


def check_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export is readable, has its dataset's required columns and contains at least one record."""
    files_df = read_repartitioned(spark, data_dir, "export_files")
    return exports.check_schemas(files_df, read_datasets(spark, data_dir))


def unpivot_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot crosstab sheets with one column per area into rows of area, year, rate and category."""
    cells_df = read_table(spark, data_dir, "sheet_cells")
    return sheets.unpivot_sheets(cells_df, sheets.sheet_layouts(cells_df))


def read_boundary_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the GeoJSON files of all providers into one geometry table and return metadata for each feature.

    Publishes the geometries as ``boundary_features``, and unreadable files and unnamed features as
    ``reports/boundary_problems``.
    """
    workspace = Workspace(spark, out_dir)
    parsed_df = geojson.read_features(
        read_repartitioned(spark, data_dir, "boundary_files", "file_id")
    )
    features_df = workspace.store("boundary_features", parsed_df)
    problem_label = first_matching_label(
        {
            "unreadable": ~F.col("is_readable"),
            "no_name": F.isnotnull("feature_no") & F.isnull("area_name"),
        }
    )
    problems_df = features_df.select(
        "file_id", "file_name", "feature_no", problem_label.alias("problem")
    ).dropna(subset="problem")
    workspace.publish("reports/boundary_problems", problems_df, "csv")
    return features_df.where("feature_no IS NOT NULL").select(
        "file_id",
        "feature_no",
        "area_name",
        "crs",
        "geometry_type",
        *geojson.outline_extent(),
    )
