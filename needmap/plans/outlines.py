"""Jobs that validate, repair and simplify geometries, and compute centroids and spatial weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.functions.outlines import surface, vertex_count
from needmap.operators import geometry, mapping
from needmap.operators.frames import unpivot_columns
from needmap.operators.names import with_area
from needmap.operators.neighbours import nearest_neighbours, queen_neighbours
from needmap.operators.provenance import get_current_entries
from needmap.operators.quality import require_no_violations
from needmap.plans.ingestion import ingest_boundaries
from needmap.plans.inputs import RawData, load_area_scores, read_shapes
from needmap.session import run_concurrently, materialize, materialize_as_table
from needmap.sources import geojson
from needmap.sources.archive import ARCHIVED_SOURCE_PREFIX, Archive
from needmap.sources.intake import BOUNDARY_DATASET
from needmap.sources.tables import read_table
from needmap.sources.workspace import Workspace
from needmap.specs import N_NEIGHBOURS, OUTLINE_TOLERANCES

SHAPES_TABLE = "area_shapes"


def boundaries_to_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Convert each office's current boundaries into repaired geometries with canonical area names.

    Ingests the boundary files, then publishes ``area_shapes`` from the archive for downstream spatial jobs. Returns
    the outcome of each feature. With ``strict``, unknown area names are reported and the job fails before publishing
    any shapes.
    """
    archive = Archive(Workspace(spark, out_dir))
    raw = RawData(spark, data_dir)
    name_dictionary, _ = run_concurrently(
        spark,
        lambda: materialize_as_table(raw.dictionary),
        lambda: ingest_boundaries(spark, data_dir, archive.workspace.root),
    )
    return publish_shapes(archive, raw.table("boundary_files"), name_dictionary, strict)


def geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each geometry and report its first defect."""
    validated_df = geometry.with_defect(read_shapes(spark, data_dir))
    return validated_df.selectExpr(
        "shape_id", "area", "defect IS NULL AS is_valid", "defect"
    )


def repair_geometries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair invalid geometries for spatial analysis and return the repair status of each shape.

    Publishes ``repaired_shapes``, which has the columns of ``area_shapes`` and is a drop-in replacement for it.
    """
    shapes = read_shapes(spark, data_dir).withColumn("n_before", vertex_count("geom"))
    repaired_df = Workspace(spark, out_dir).store(
        "repaired_shapes", geometry.repair_shapes(shapes)
    )
    return repaired_df.select(
        "shape_id",
        "area",
        "defect",
        "status",
        F.isnotnull("geom").alias("is_valid"),
        "n_before",
        vertex_count("geom").alias("n_after"),
        surface("geom").alias("surface"),
    )


def simplify_boundaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerances: Mapping[str, float] = OUTLINE_TOLERANCES,
) -> DataFrame:
    """Simplify the valid geometries at each tolerance, preserving validity, and publish ``simplified_shapes``."""
    shapes = read_shapes(spark, data_dir)
    valid_df = geometry.with_defect(shapes).where("defect IS NULL")
    tolerance_cols = {
        name: F.lit(float(tolerance)) for name, tolerance in tolerances.items()
    }
    unpivoted_df = unpivot_columns(
        valid_df,
        [*shapes.columns, vertex_count("geom").alias("n_before")],
        tolerance_cols,
        "detail",
        "tolerance",
    )
    metric_cols = {"n_after": vertex_count("geom"), "surface": surface("geom")}
    simplified_df = geometry.simplify_shapes(
        unpivoted_df, F.col("tolerance")
    ).withColumns(metric_cols)
    stored_df = Workspace(spark, out_dir).store("simplified_shapes", simplified_df)
    return stored_df.select(
        "shape_id", "detail", "n_before", "n_after", "surface", "kept_original"
    )


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted centroid of each area's geometry."""
    return geometry.compute_area_centroids(read_shapes(spark, data_dir))


def crosswalk_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to the parent's geometry for split areas that have none, without inheriting the parent's values."""
    scores = load_area_scores(spark, data_dir)
    centroids = materialize(area_centroids(spark, data_dir))
    resolved_df = mapping.borrow_parent_location(
        scores, centroids, read_table(spark, data_dir, "area_hierarchy")
    )
    return resolved_df.select(
        "area",
        "geometry_source",
        "geometry_area",
        "shape_id",
        "centroid_x",
        "centroid_y",
        "score",
    )


def knn_weights(
    spark: SparkSession, data_dir: str, *, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each area, so that islands also have neighbours."""
    return nearest_neighbours(materialize(area_centroids(spark, data_dir)), k)


def queen_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link the areas whose outlines share a vertex. Those without any neighbour go to ``reports/islands``."""
    shapes = read_shapes(spark, data_dir)
    area_shape_ids = materialize(
        geometry.compute_area_centroids(shapes).select("area", "shape_id")
    )
    neighbour_pairs = queen_neighbours(
        shapes.join(area_shape_ids.select("shape_id"), "shape_id", "left_semi")
    )
    islands = area_shape_ids.join(
        neighbour_pairs.select("area").distinct(), "area", "left_anti"
    )
    Workspace(spark, out_dir).publish("reports/islands", islands, "csv")
    return neighbour_pairs


def spatial_join_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    expected_areas: int | None = None,
) -> DataFrame:
    """List the violations that prevent ranked areas and geometries from joining into a complete, valid dataset.

    With ``strict``, any violations are published to ``violations/spatial_join`` and the job fails. Strict mode also
    fails if the area count differs from ``expected_areas``.
    """
    scores = load_area_scores(spark, data_dir)
    validated_shapes = geometry.with_defect(read_shapes(spark, data_dir))
    if strict:
        mapping.join_strictly(
            scores, validated_shapes, expected_areas, Workspace(spark, out_dir)
        )
    return mapping.join_problems(scores, validated_shapes).select(
        "area", F.explode("problems").alias("problem"), "n_shapes"
    )


def publish_shapes(
    archive: Archive,
    offices: DataFrame,
    name_dictionary: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Publish ``area_shapes`` from the current archived feature collections and return the outcome of each feature.

    Only the mirror provider's boundaries are detailed enough. Offices in ``offices`` or the manifest whose current
    collection is missing or comes from another provider are reported in ``reports/offices_without_mirror``. Features
    with an unknown name or no surface area are quarantined in ``quarantine/area_shapes``. ``is_repaired`` flags the
    geometries that were repaired.
    """
    workspace = archive.workspace
    current_entries = materialize(
        get_current_entries(
            archive.manifest.read().where(F.col("dataset") == BOUNDARY_DATASET)
        )
    )
    is_usable = (F.col("dataset_version") == geojson.MIRROR_PROVIDER) & F.col(
        "source_url"
    ).startswith(ARCHIVED_SOURCE_PREFIX)
    expected_offices = (
        offices.select("office_id")
        .distinct()
        .join(current_entries, "office_id", "full")
    )
    offices_without_mirror = expected_offices.where(
        ~F.coalesce(is_usable, F.lit(False))
    ).selectExpr("office_id", "dataset_version AS provider")

    parsed_df = archive.read_features(current_entries.where(is_usable))
    repaired_df = geometry.repair_shapes(parsed_df).withColumn(
        "crs", F.lit(geojson.CRS84)
    )
    outcome_expr = "CASE WHEN area IS NULL THEN 'unknown_area' WHEN status = 'valid' THEN 'unchanged' ELSE status END"
    resolved_df = with_area(repaired_df.drop("geom"), name_dictionary).withColumn(
        "outcome", F.expr(outcome_expr)
    )
    metric_cols = {
        name: F.when(F.isnotnull("area"), F.col(name))
        for name in ("surface", "centroid_x", "centroid_y")
    }
    features = materialize(
        resolved_df.join(
            geometry.compute_shape_centroids(repaired_df), "shape_id", "left"
        ).withColumns(metric_cols)
    )
    if strict:
        require_no_violations(
            features.where("area IS NULL").select("area_name").distinct(),
            "unknown area names",
            workspace,
        )

    valid_df = features.where("surface IS NOT NULL").selectExpr(
        "shape_id", "area", "status = 'repaired' AS is_repaired"
    )
    shapes = repaired_df.join(valid_df, "shape_id").select(
        "shape_id", "area", "crs", "geom", "is_repaired"
    )
    reason_expr = (
        "if(outcome IN ('unchanged', 'repaired'), 'no_surface', outcome) AS reason"
    )
    quarantined_df = features.where("surface IS NULL").selectExpr(
        "office_id", "feature_no", "area_name", reason_expr, "defect"
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.publish(SHAPES_TABLE, shapes),
        lambda: workspace.publish(f"quarantine/{SHAPES_TABLE}", quarantined_df, "csv"),
        lambda: workspace.publish(
            "reports/offices_without_mirror", offices_without_mirror, "csv"
        ),
    )
    return features.select(
        "office_id", "feature_no", "area_name", "area", "crs", "outcome", *metric_cols
    )
