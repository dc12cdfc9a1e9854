"""Input loaders shared by multiple jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.operators.cleaning import deduplicate_lines
from needmap.operators.datasets import Datasets
from needmap.operators.frames import join_dimension
from needmap.operators.merging import merge_latest
from needmap.operators.names import (
    build_name_dictionary,
    build_name_variants,
    get_official_areas,
)
from needmap.operators.provenance import get_current_entries, current_lines
from needmap.operators.scoring import fit_index, score_index
from needmap.session import materialize
from needmap.sources.archive import ARCHIVED_SOURCE_PREFIX, Archive
from needmap.sources.tables import (
    digest,
    fingerprint,
    read_datasets,
    read_repartitioned,
    read_table,
    read_wide_table,
)
from needmap.specs import PRIMARY_INDEX, IndexSpec

RAW_TABLE_NAMES = ("indicator_rows", "manifest_entries", "area_list", "area_aliases")


@dataclass
class RawData:
    """Lazy access to the raw indicator data, its manifest and the area name lookup tables.

    If ``archive`` is set, its manifest replaces ``manifest_entries`` and its rows are unioned with ``indicator_rows``.
    """

    spark: SparkSession
    data_dir: str
    archive: Archive | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def fingerprint(self, *other_tables: str) -> str:
        """Return a digest that changes whenever the inputs change."""
        n_appends = self.archive and self.archive.manifest.n_appends
        return digest(
            fingerprint(self.spark, self.data_dir, *RAW_TABLE_NAMES, *other_tables),
            n_appends,
        )

    @cached_property
    def datasets(self) -> Datasets:
        return read_datasets(self.spark, self.data_dir)

    @cached_property
    def manifest(self) -> DataFrame:
        return (
            self.archive.manifest.read()
            if self.archive
            else self.table("manifest_entries")
        )

    @cached_property
    def areas(self) -> DataFrame:
        """Official areas deduplicated by name, keeping the maximum ``area_code``."""
        return (
            get_official_areas(self.table("area_list"))
            .groupBy("area")
            .agg(F.max("area_code").alias("area_code"))
        )

    @cached_property
    def dictionary(self) -> DataFrame:
        return build_name_dictionary(
            build_name_variants(self.areas, self.table("area_aliases"))
        )

    @cached_property
    def lines(self) -> DataFrame:
        return (
            self._stored_lines
            if self.archive is None
            else self._with_archived(self._stored_entries)
        )

    @cached_property
    def current_lines(self) -> DataFrame:
        """Rows of the current files. Only stored rows need a join, as the archive read is limited to current files."""
        if self.archive is None:
            return current_lines(self.lines, self.manifest)
        return self._with_archived(current_lines(self._stored_entries, self.manifest))

    @cached_property
    def merged(self) -> DataFrame:
        """The wide table built from the current files, including out-of-range rows."""
        return merge_latest(self.current_lines, self.dictionary, self.areas)

    def with_stored_areas(self) -> RawData:
        """Materialise ``areas`` to avoid recomputing it in jobs that use it both directly and via ``dictionary``."""
        self.areas = materialize(self.areas)
        return self

    def clean(self) -> list[DataFrame]:
        """Return the deduplicated current rows and the official areas, both materialised."""
        self.with_stored_areas()
        return [
            materialize(deduplicate_lines(self.current_lines, self.dictionary)),
            self.areas,
        ]

    @cached_property
    def _stored_lines(self) -> DataFrame:
        return read_repartitioned(self.spark, self.data_dir, "indicator_rows", "row_id")

    @property
    def _stored_entries(self) -> DataFrame:
        return self.manifest.where(
            ~F.col("source_url").startswith(ARCHIVED_SOURCE_PREFIX)
        ).select("entry_id")

    def _with_archived(self, stored_entries: DataFrame) -> DataFrame:
        """Union the rows of ``stored_entries`` with those of the archive's current files, which get higher row IDs."""
        max_row_id = self._stored_lines.agg(F.max("row_id")).collect()[0][0] or 0
        archived_lines = self.archive.read_lines(
            get_current_entries(self.manifest), max_row_id + 1
        )
        return join_dimension(
            self._stored_lines, stored_entries, ["entry_id"], "left_semi"
        ).unionByName(archived_lines)


def load_scored_areas(
    spark: SparkSession, data_dir: str, spec: IndexSpec = PRIMARY_INDEX
) -> DataFrame:
    """Load the wide table and add the dimension columns and ``score``."""
    return score_index(read_wide_table(spark, data_dir), spec)


def load_area_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``area`` with its primary index ``score``."""
    wide_df = read_table(spark, data_dir, "area_indicators")
    return (
        fit_index(wide_df, PRIMARY_INDEX)
        .with_scores(wide_df, {"score": PRIMARY_INDEX})
        .select("area", "score")
    )


def read_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "area_shapes", "shape_id")
