"""Compute exact ranks and row indexes without sorting a whole table, or a whole group, in one task.

A histogram splits the values into buckets of about equal size and gives the exact number of rows before each. Every
bucket is then sorted independently and offset by that number, so the rows are shuffled once. A skewed value that would
overflow a bucket gets its own; its rows all tie, need no sorting, and are salted across several tasks. Nulls are salted
in the same way.

The input is read more than once, so pass a scan or a materialized table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from needmap.functions.numeric import finite
from needmap.kernels.breaks import bucket_step
from needmap.operators.frames import nested_literal, join_dimension, with_bucket
from needmap.operators.histograms import (
    unpivot_to_series,
    run_search_by_group,
    run_searches,
)
from needmap.session import task_count

# Buckets are hash-partitioned across tasks, so several per task balance the load.
BUCKETS_PER_TASK = 4
# Bucket edges are embedded in the query plan as literals, so cap their number. Larger buckets spill like any sort.
MAX_BUCKETS = 16_384
_LAYOUT_TYPE = "array<array<double>>"


def with_ranks(
    df: DataFrame,
    columns: Sequence[str],
    by: Mapping[str, Sequence] | None = None,
    key: str = "area",
    layouts: Sequence | None = None,
) -> DataFrame:
    """Rank ``columns`` over the whole table, or within a few groups: ``by`` lists the values of each group column.

    For a column ``c`` this adds the following, all null where ``c`` is not a finite number:

    * ``c_rank``: 1 plus the number of greater values, so ties share the best rank;
    * ``c_mid_rank``: the ascending rank, averaged over ties;
    * ``c_percentile``: the mid rank as a percentage of ``c_count``, the number of values in the group.

    A caller that already scans the values can pass the ``bucket_search`` results as ``layouts``, ordered by column and
    then group.
    """
    group_index, n_groups = F.lit(0), 1
    for name, labels in (by or {}).items():
        label_index = (
            F.nullif(F.array_position(F.lit(list(labels)), F.col(name)), F.lit(0)).cast(
                "int"
            )
            - 1
        )
        group_index, n_groups = group_index * len(labels) + label_index, n_groups * len(
            labels
        )
    if layouts is None:
        series_df = unpivot_to_series(df, columns, group_index.alias("group_no"))
        series_df = series_df.selectExpr(
            f"series * {n_groups} + group_no AS series", "value"
        )
        layouts = run_searches(
            series_df,
            [(series, bucket_search(df)) for series in range(len(columns) * n_groups)],
        )
    for i, column in enumerate(columns):
        column_layouts = layouts[i * n_groups : (i + 1) * n_groups]
        n_buckets = max(
            (len(layout[0]) for layout in column_layouts if layout), default=0
        )
        df_with_layout = df.withColumn(
            "_layout",
            F.get(
                nested_literal(column_layouts, f"array<{_LAYOUT_TYPE}>"), group_index
            ),
        )
        df = _rank_by_layout(df_with_layout, column, list(by or ()), key, n_buckets)
    return df


def with_group_ranks(
    df: DataFrame, column: str, by: Sequence[str], key: str = "area"
) -> DataFrame:
    """Like ``with_ranks``, for any number of groups of any size. Rows with a null group key get a null rank."""
    layouts = run_search_by_group(df, column, by, bucket_search(df), _LAYOUT_TYPE)
    df_with_layout = join_dimension(
        df, layouts.withColumnRenamed("answer", "_layout"), by
    )
    return _rank_by_layout(df_with_layout, column, by, key, 3 * _bucket_count(df))


def with_row_index(
    df: DataFrame, index_col: str, order_col: str, *tiebreak_cols: str
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_col``, which must be numeric, finite and unique or nearly so."""
    (layout,) = run_searches(
        unpivot_to_series(df, [order_col]), [(0, bucket_search(df))]
    )
    df_with_layout = df.withColumn(
        "_layout", nested_literal(layout or [[], []], _LAYOUT_TYPE)
    )
    bucketed = with_bucket(
        df_with_layout,
        "_bucket",
        order_col,
        "_layout[0]",
        len(layout[0]) if layout else 0,
    )
    df_with_offset = bucketed.select(
        *df.columns, F.expr("bigint(get(_layout[1], _bucket - 1)) AS _before")
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("_before").orderBy(order_col, *tiebreak_cols)
    )
    return df_with_offset.select(
        *df.columns, (F.col("_before") + bucket_row_number - 1).alias(index_col)
    )


def _bucket_count(df: DataFrame) -> int:
    return min(MAX_BUCKETS, BUCKETS_PER_TASK * task_count(df.sparkSession))


def bucket_search(df: DataFrame) -> partial:
    """Return the histogram search that computes a series' bucket layout, sized for the session of ``df``."""
    return partial(bucket_step, buckets=_bucket_count(df))


def _rank_by_layout(
    df: DataFrame, column: str, by: Sequence[str], key: str, n_buckets: int
) -> DataFrame:
    """Rank rows using the ``_layout`` column, which holds the ``bucket_step`` result for each row's group."""
    passthrough_cols = [f"`{name}`" for name in df.columns if name != "_layout"]
    over_clause = (
        f"OVER (PARTITION BY {', '.join([*by, '_bucket', '_salt'])} ORDER BY _value)"
    )
    n_salts_expr = f"coalesce(int(get(_layout[2], _bucket - 1)), {_bucket_count(df)})"
    return (
        with_bucket(
            df.withColumn("_value", finite(column)),
            "_bucket",
            "_value",
            "_layout[0]",
            n_buckets,
        )
        .selectExpr(
            "* EXCEPT (_layout)",
            "bigint(get(_layout[1], _bucket - 1)) AS _before",
            "bigint(get(_layout[1], _bucket)) AS _through",
            "if(_bucket > 0, bigint(element_at(_layout[1], -1)), NULL) AS _count",
            f"if({n_salts_expr} > 1, pmod(xxhash64(`{key}`), {n_salts_expr}), NULL) AS _salt",
        )
        .selectExpr(
            "*",
            f"_before + rank() {over_clause} AS _first",
            f"if(_salt IS NULL, _before + count(*) {over_clause}, _through) AS _last",
        )
        .selectExpr(
            *passthrough_cols,
            f"_count - _last + 1 AS `{column}_rank`",
            f"(_first + _last) / 2 AS `{column}_mid_rank`",
            f"100 * ((_first + _last) / 2) / _count AS `{column}_percentile`",
            f"_count AS `{column}_count`",
        )
    )
