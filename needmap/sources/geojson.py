"""Parse GeoJSON FeatureCollections into geometries and serialize geometries as GeoJSON features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.functions.coordinates import (
    resolve_coordinates,
    split_at_coordinates,
    parse_geometry,
    restore_coordinates,
    mask_coordinates,
)
from needmap.functions.json_text import (
    json_elements,
    json_entries,
    parse_json_fields,
    parse_json_object,
    json_string,
    tag_json,
    untag_json,
)
from needmap.functions.nested import let, record
from needmap.functions.outlines import vertex_count
from needmap.operators.frames import with_column_once

# Provider of the detailed boundaries, delivered as one file per area.
MIRROR_PROVIDER = "mirror"
# Regex matching the property that holds the area name, by provider.
NAME_PROPERTIES = {MIRROR_PROVIDER: r"\AWADMPR\z", "manual": r"(?i)nama|prov"}
DEFAULT_NAME_PROPERTY = r"(?i)\A(?:NAME_1|PROVINCE|PROVINSI)\z"

# GeoJSON without a crs member is in WGS 84 longitude and latitude, which CRS84 names explicitly.
DEFAULT_CRS = "EPSG:4326"
CRS84 = "urn:ogc:def:crs:OGC:1.3:CRS84"

PIECE_CHARACTERS = 1 << 18

# Builds a feature's output columns from its coordinate-masked JSON and the split parts of the source text.
FeatureExtractor = Callable[[Column, Column], dict[str, Column]]


def read_features(files: DataFrame) -> DataFrame:
    """Return one row per feature with ``feature_no``, ``area_name``, ``geometry_type``, ``geom`` and the file ``crs``.

    ``geom`` is null unless the geometry is a correctly nested (multi)polygon. A file without features yields one row
    with a null ``feature_no``, and ``is_readable`` indicates whether it was a FeatureCollection. Other columns of
    ``files`` are passed through. There is no shuffle, and a task holds only one file's text and one geometry's
    coordinates in memory at a time.
    """
    return _with_outline(_explode_features(files, _parse_geometry))


def parse_features(lines: DataFrame) -> DataFrame:
    """Replace the ``feature`` JSON column with the parsed ``area_name``, ``geometry_type`` and ``geom``."""

    def extract_fields(parts: Column) -> Column:
        features = F.array(tag_json(mask_coordinates(parts)))
        return F.transform(
            features,
            lambda x: record(
                area_name=_extract_area_name(x), **_parse_geometry(x, parts)
            ),
        )

    passthrough_cols = (name for name in lines.columns if name != "feature")
    return _with_outline(
        lines.select(
            *passthrough_cols,
            F.inline(let(split_at_coordinates("feature"), extract_fields)),
        )
    )


def read_feature_chunks(files: DataFrame) -> DataFrame:
    """Read features like ``read_features``, but return each as single-line JSON instead of a parsed geometry.

    The JSON is split into size-limited ``text`` chunks with a 0-based ``piece_no``, so that no downstream step holds a
    whole geometry. Coordinates keep their original digits. Features that are not JSON objects are written as null.
    """

    def split_into_chunks(feature: Column, parts: Column) -> dict[str, Column]:
        line = restore_coordinates(
            F.regexp_replace(untag_json(feature), r"[\r\n]", " "), parts
        )
        line = F.when(feature.startswith("{"), line).otherwise("null")
        return {
            "pieces": F.regexp_extract_all(
                line, F.lit(f"(?s).{{1,{PIECE_CHARACTERS}}}+"), 0
            )
        }

    return (
        _explode_features(files, split_into_chunks)
        .select("*", F.posexplode("pieces").alias("piece_no", "text"))
        .drop("pieces")
    )


def outline_extent(geom_col: str = "geom") -> list[Column]:
    """Return columns for a geometry's polygon, ring and vertex counts and its bounding box."""

    def compute_bound(reducer: Callable[..., Column], axis: int) -> Column:
        def reduce_ring(bound: Column, ring: Column) -> Column:
            return F.aggregate(
                ring, bound, lambda acc, vertex: reducer(acc, vertex[axis])
            )

        return F.aggregate(F.flatten(geom_col), F.lit(None).cast("double"), reduce_ring)

    return [
        F.array_size(geom_col).cast("bigint").alias("n_polygons"),
        F.array_size(F.flatten(geom_col)).cast("bigint").alias("n_rings"),
        vertex_count(geom_col).alias("n_vertices"),
        compute_bound(F.least, 0).alias("min_x"),
        compute_bound(F.least, 1).alias("min_y"),
        compute_bound(F.greatest, 0).alias("max_x"),
        compute_bound(F.greatest, 1).alias("max_y"),
    ]


def feature_collection_header(crs: Column) -> Column:
    """Build the FeatureCollection text that precedes the first feature. Close the collection with ``]}``."""
    crs_json = F.to_json(
        F.struct(
            F.lit("name").alias("type"), F.struct(crs.alias("name")).alias("properties")
        )
    )
    return F.concat(
        F.lit('{"type":"FeatureCollection","crs":'), crs_json, F.lit(',"features":[\n')
    )


def to_geojson_features(df: DataFrame, geom_col: str = "geom") -> DataFrame:
    """Convert rows to GeoJSON features. Their JSON output is newline-delimited, so it can be split and streamed."""
    return df.select(
        F.lit("Feature").alias("type"),
        F.struct(*(name for name in df.columns if name != geom_col)).alias(
            "properties"
        ),
        F.struct(
            F.lit("MultiPolygon").alias("type"), F.col(geom_col).alias("coordinates")
        ).alias("geometry"),
    )


def _explode_features(files: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Explode each file into its features in a single step, because every extra step would copy the file's text."""

    def parse_file(parts: Column) -> Column:
        def build_rows(collection: Column) -> Column:
            has_features = F.array_size(collection["features"]) > 0
            return F.transform(
                F.when(has_features, collection["features"]).otherwise(
                    F.array(F.lit(None).cast("string"))
                ),
                lambda feature, index: record(
                    is_readable=collection["features"].isNotNull(),
                    crs=collection["crs"],
                    feature_no=F.when(has_features, index + 1),
                    area_name=_extract_area_name(feature),
                    **extractor(feature, parts),
                ),
            )

        members = let(
            mask_coordinates(parts),
            lambda text: parse_json_object(text, "crs", "features"),
        )
        return let(let(members, lambda obj: _parse_collection(obj, parts)), build_rows)

    passthrough_cols = (name for name in files.columns if name != "file_text")
    return files.select(
        *passthrough_cols, F.inline(let(split_at_coordinates("file_text"), parse_file))
    )


def _parse_collection(members: Column, parts: Column) -> Column:
    crs = let(
        _get_json_field(_get_json_field(members["crs"], "properties"), "name"),
        json_string,
    )
    # An empty features array is also a valid coordinate array, so it may have been masked.
    features = F.coalesce(
        F.btrim(resolve_coordinates(members["features"], parts), F.lit(" \t\r\n")),
        members["features"],
    )
    return record(
        features=let(features, json_elements), crs=F.coalesce(crs, F.lit(DEFAULT_CRS))
    )


def _parse_geometry(feature: Column, parts: Column) -> dict[str, Column]:
    geometry = _get_json_field(feature, "geometry")
    return {
        "geometry_type": let(_get_json_field(geometry, "type"), json_string),
        "coordinates": resolve_coordinates(
            _get_json_field(geometry, "coordinates"), parts
        ),
    }


def _with_outline(features: DataFrame) -> DataFrame:
    geom = parse_geometry(F.col("geometry_type"), F.col("coordinates"))
    return with_column_once(features, "geom", geom).drop("coordinates")


def _get_json_field(value: Column, name: str) -> Column:
    return let(value, lambda obj: parse_json_fields(obj, name)[name])


def _extract_area_name(feature: Column) -> Column:
    """Return the first property matching the name pattern for the row's ``provider``, if its value is a string."""
    properties = let(_get_json_field(feature, "properties"), json_entries)
    return let(F.get(F.filter(properties, _is_name_property), 0)["value"], json_string)


def _is_name_property(entry: Column) -> Column:
    matches = entry["key"].rlike(DEFAULT_NAME_PROPERTY)
    for provider, pattern in NAME_PROPERTIES.items():
        matches = F.when(
            F.col("provider") == provider, entry["key"].rlike(pattern)
        ).otherwise(matches)
    return matches
