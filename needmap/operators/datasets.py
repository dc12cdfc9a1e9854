"""The configured datasets and their data contracts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.errors import SpecificationError
from needmap.operators.frames import nested_literal

MAX_DATASETS = 10_000


@dataclass(frozen=True)
class Datasets:
    """Rows of ``dataset_specs``, validated to be small enough to broadcast.

    The data is heavily skewed across a handful of datasets, so a join on ``dataset`` must never shuffle. The row limit
    makes it safe to broadcast this table in every such join.
    """

    table: DataFrame

    @classmethod
    def of(cls, specs: DataFrame) -> Datasets:
        rows = specs.coalesce(1).limit(MAX_DATASETS + 1).toArrow()
        if len(rows) > MAX_DATASETS:
            raise SpecificationError(
                f"more than {MAX_DATASETS} datasets are configured"
            )
        return cls(specs.sparkSession.createDataFrame(rows, specs.schema))

    @property
    def names(self) -> list[str]:
        return sorted(row.dataset for row in self.table.select("dataset").collect())

    @property
    def cubes(self) -> Datasets:
        """The datasets that are fetched as statistical cubes."""
        return self.where(F.isnotnull("table_id"))

    @property
    def indicators(self) -> Datasets:
        """The datasets that have a column in the wide table."""
        return self.where(F.isnotnull("value_column"))

    def where(self, condition: Column) -> Datasets:
        return Datasets(self.table.where(condition))

    def attach(self, df: DataFrame, *fields: str, how: str = "inner") -> DataFrame:
        """Add the given spec ``fields`` to ``df`` with a broadcast join on ``dataset``."""
        return df.join(
            F.broadcast(self.table.select("dataset", *fields)), "dataset", how
        )


def cross_join_datasets(df: DataFrame, dataset_names: Sequence[str]) -> DataFrame:
    """Replicate every row for each of ``dataset_names``, adding the name as ``dataset``."""
    return df.withColumn(
        "dataset", F.explode(nested_literal(list(dataset_names), "array<string>"))
    )
