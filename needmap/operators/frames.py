"""General DataFrame utilities: reshaping, bucketing and skew-resistant joins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.session import task_count


def nested_literal(value: Any, schema: str) -> Column:
    """Build a nested literal from one JSON string, since ``F.lit`` makes a JVM call for every element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    values: Mapping[Any, Column],
    key_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, with the entry in ``key_col`` and ``value_col``."""
    entries = (
        F.struct(F.lit(key).alias(key_col), value.alias(value_col))
        for key, value in values.items()
    )
    return df.select(*id_cols, F.inline(F.array(*entries)))


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but ``value`` is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would reparse a document or
    recompute a score for each condition. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_columns_once(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Like ``with_column_once`` for multiple columns. No expression may reference a column that is being replaced."""
    values_struct = F.struct(*(value.alias(name) for name, value in values.items()))
    return df.drop(*values).select("*", F.inline(F.array(values_struct)))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, which may be skewed on the join key, to a ``dimension`` of any size.

    Spark broadcasts a small dimension and otherwise uses adaptive execution to split skewed partitions of ``facts``.
    Splitting requires both sides to come directly from a shuffle, which is not the case when the dimension was just
    aggregated on the join key. Recomputing a key column hides that partitioning so skew handling still applies.
    """
    return facts.join(with_column_once(dimension, on[0], F.col(on[0])), list(on), how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Like ``join_dimension``, but uses salting instead of adaptive execution. ``dimension`` must be unique per key.

    Facts are salted with a hash of ``salt_by``, and each dimension row is replicated only for the salts that occur with
    its key. ``facts`` is scanned twice, so it should be cheap to compute.
    """
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(task_count(facts.sparkSession)))
    )
    salted_dimension = (
        salted_facts.select(join_key, "_salt").distinct().join(dimension, join_key)
    )
    return salted_facts.join(salted_dimension, [join_key, "_salt"], how).drop("_salt")


def with_bucket(
    df: DataFrame, output_col: str, value_col: str, edges_col: str, max_edges: int
) -> DataFrame:
    """Add a bucket index: how many elements of the ascending array ``edges_col`` are <= ``value_col``, or 0 for null.

    The binary search is unrolled into projections, so it stays in generated code even with thousands of edges.
    """
    position, step_exprs = "0", {}
    for bit in reversed(range(max_edges.bit_length())):
        next_position = f"{position} + {1 << bit}"
        step_exprs[f"_step{bit}"] = (
            f"if(try_element_at({edges_col}, {next_position}) <= `{value_col}`, {next_position}, {position}) AS _step{bit}"
        )
        position = f"_step{bit}"
    return df.selectExpr("*", *step_exprs.values(), f"{position} AS {output_col}").drop(
        *step_exprs
    )


def max_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Unlike a window, this aggregates before the shuffle."""
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(non_key_struct, order_by).alias("row"))
        .select(*keys, "row.*")
        .select(df.columns)
    )
