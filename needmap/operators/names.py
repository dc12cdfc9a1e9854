"""Resolve the area name variants used by offices against the official list of areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from needmap.functions.text import name_key, title_case, trimmed
from needmap.operators.frames import join_dimension, salted_join, with_column_once
from needmap.operators.quality import require_no_violations
from needmap.session import materialize_as_table
from needmap.sources.workspace import Workspace


def get_official_areas(area_list: DataFrame) -> DataFrame:
    """Return the ``area_code`` and canonical ``area`` name of every listed area. A name can have several codes."""
    normalized = with_column_once(
        area_list.where("NOT is_total"), "area", title_case(trimmed("raw_name"))
    )
    return normalized.where("area != ''").select("area_code", "area")


def build_name_variants(areas: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the name variants of each code: its name, its aliases, and its name without spaces and dots."""
    derived_variants = areas.select(
        "area_code",
        F.explode(F.array("area", F.translate("area", " .", ""))).alias("variant"),
        "area",
    )
    alias_variants = join_dimension(
        areas, aliases, ["area"], "inner"
    ).withColumnRenamed("alias_name", "variant")
    return derived_variants.unionByName(alias_variants).where(
        "variant = area OR lower(variant) != lower(area)"
    )


def build_name_dictionary(variants: DataFrame) -> DataFrame:
    """Build a lookup table with one row per ``name_key``. If several areas share a key, keep the highest code."""
    grouped = variants.groupBy(name_key("variant").alias("name_key"))
    return grouped.agg(
        F.max_by("area", "area_code").alias("area"),
        F.max("area_code").alias("area_code"),
    )


def with_area(
    df: DataFrame, dictionary: DataFrame, name: str = "area_name"
) -> DataFrame:
    """Add ``area`` and ``area_code`` by looking up the ``name`` column, ignoring case and padding; null if unmatched."""
    return join_dimension(
        df.withColumn("name_key", name_key(name)), dictionary, ["name_key"]
    ).drop("name_key")


def resolve_strictly(
    df: DataFrame,
    dictionary: DataFrame,
    name: str = "area_name",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Like ``with_area``, but if any names are unmatched, write them all to the ``workspace`` and raise."""
    distinct_names = with_area(df.select(name).distinct(), dictionary, name)
    require_no_violations(
        distinct_names.where("area IS NULL").select(name),
        "unknown area names",
        workspace,
    )
    return with_area(df, dictionary, name)


def resolve_names_lenient(
    df: DataFrame, dictionary: DataFrame, name: str = "area_name"
) -> tuple[DataFrame, DataFrame]:
    """Return the matched rows, and the unmatched names (e.g. national totals) with the ``n_rows`` dropped for each.

    Each distinct name is resolved once, and the join is salted to avoid skew on frequent names.
    """
    name_counts = materialize_as_table(
        with_area(df.groupBy(name).agg(F.count("*").alias("n_rows")), dictionary, name)
    )
    matched = salted_join(
        df,
        name_counts.where("area IS NOT NULL").drop("n_rows"),
        name,
        F.struct(*df.columns),
        "inner",
    )
    return matched.select(*df.columns, "area", "area_code"), name_counts.where(
        "area IS NULL"
    ).select(name, "n_rows")
