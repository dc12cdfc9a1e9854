"""Exact quantiles, natural breaks and sort buckets by iterative histogram refinement.

Every pass is one scan with a map-side aggregation into a few thousand bins. The next pass subdivides only the bins
that can contain a result, which narrows the search about a hundredfold. Input rows are never sorted or shuffled, so
skewed values add no cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from needmap.errors import FitError
from needmap.functions.numeric import finite
from needmap.kernels.breaks import Histogram, SearchStep, build_histogram, quantile_step
from needmap.operators.frames import (
    nested_literal,
    join_dimension,
    union_all,
    with_bucket,
)
from needmap.session import materialize

Search = Callable[[Histogram], SearchStep]

# A search takes two to four passes, plus one for each hundredfold increase in data size.
MAX_PASSES = 64

# The range is unknown in the first pass. This scale uses about 2,000 bins for [0, 1] and under 54,000 for all doubles.
_INITIAL_BIN_SQL = "floor(signum(value) * log1p(log1p(abs(value))) * 4096)"
_REFINED_BIN_SQL = """CASE WHEN value < high THEN floor((value - low) / (high - low) * (parts - 0.5d))
                      WHEN value = high THEN floor(parts - 1) END"""
_REFINE_RANGES_TYPE = "array<array<double>>"


def unpivot_to_series(
    df: DataFrame, value_cols: Sequence[Column | str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot ``value_cols`` to one row per finite ``value``, with the column's index in that list as ``series``."""
    unpivoted_df = df.select(
        *id_cols,
        F.posexplode(F.array(*map(finite, value_cols))).alias("series", "value"),
    )
    return unpivoted_df.where("value IS NOT NULL")


def run_searches(series_df: DataFrame, searches: Sequence[tuple[int, Search]]) -> list:
    """Run a small number of searches with shared scans, each over the ``value`` column of one ``series``."""
    return list(iter_search_results(series_df, searches))


def iter_search_results(
    series_df: DataFrame, searches: Sequence[tuple[int, Search]]
) -> Iterator:
    """Like ``run_searches``, but lazy: scan only until the next result is ready, so callers need not wait for all."""
    get_initial_histogram = _collect_histograms(_compute_bins(series_df, ["series"]))
    steps = [search(get_initial_histogram(series)) for series, search in searches]
    passes = _iter_passes()
    for search_idx in range(len(steps)):
        while steps[search_idx].zoom:
            next(passes)
            steps = _advance_searches(series_df, searches, steps)
        yield steps[search_idx].answer


def run_search_by_group(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    search: Search,
    answer_type: str = "array<double>",
) -> DataFrame:
    """Run ``search`` for each group and return ``group_cols`` and ``answer``. Group count and size are unbounded.

    The histograms stay on the executors. Only groups that have not converged are included in the next pass.
    """
    step_type = StructType.fromDDL(f"answer {answer_type}, zoom {_REFINE_RANGES_TYPE}")
    arrow_type = to_arrow_type(step_type)

    @F.arrow_udf(step_type)
    def advance_search(histograms: pa.Array) -> pa.Array:
        return pa.array(
            [
                search(build_histogram(bins.values.flatten().to_numpy()))
                for bins in histograms
            ],
            arrow_type,
        )

    values_df = unpivot_to_series(df, [value_col], *group_cols)
    pending_df = values_df
    max_ranges = 0
    converged_dfs = []
    for _ in _iter_passes():
        histograms_df = (
            _compute_bins(pending_df, group_cols, max_ranges)
            .groupBy(*group_cols)
            .agg(F.collect_list("bin").alias("bins"))
        )
        steps_df = materialize(
            histograms_df.select(
                *group_cols, advance_search("bins").alias("step")
            ).select(*group_cols, "step.*")
        )
        converged_dfs.append(steps_df.where("zoom IS NULL").drop("zoom"))
        pending_df = join_dimension(
            values_df,
            steps_df.where("zoom IS NOT NULL").drop("answer"),
            group_cols,
            "inner",
        )
        max_ranges = steps_df.selectExpr("max(array_size(zoom[0]))").collect()[0][0]
        if max_ranges is None:
            break
    return union_all(converged_dfs)


def quantile_search(shares: Sequence[float | Fraction]) -> Search:
    return partial(
        quantile_step,
        shares=[Fraction(share).limit_denominator(10**9) for share in shares],
    )


def exact_quantiles(
    df: DataFrame, value_cols: Mapping[str, Column], shares: Sequence[float]
) -> dict[str, list]:
    """Return interpolated quantiles for each of ``value_cols``, or all None for a column with no finite values."""
    searches = [(series, quantile_search(shares)) for series in range(len(value_cols))]
    results = run_searches(unpivot_to_series(df, list(value_cols.values())), searches)
    return {
        name: quantiles or [None] * len(shares)
        for name, quantiles in zip(value_cols, results)
    }


def _iter_passes() -> Iterator[int]:
    yield from range(MAX_PASSES)
    raise FitError(
        f"a search is undecided after {MAX_PASSES} passes; its input must not change between scans"
    )


def _advance_searches(
    series_df: DataFrame,
    searches: Sequence[tuple[int, Search]],
    steps: Sequence[SearchStep],
) -> list[SearchStep]:
    """Advance every unconverged search by one step, in a single scan."""
    ranges_by_series = [[] for _ in range(1 + max(series for series, _ in searches))]
    for search_idx, step in enumerate(steps):
        if step.zoom:
            ranges_by_series[searches[search_idx][0]].append(
                {"number": search_idx, "zoom": step.zoom}
            )
    ranges_literal = nested_literal(
        ranges_by_series,
        f"array<array<struct<number int, zoom {_REFINE_RANGES_TYPE}>>>",
    )
    max_ranges = max(len(step.zoom[0]) for step in steps if step.zoom)
    get_refined_histogram = _collect_histograms(
        _compute_bins(
            series_df.select("value", F.inline(F.get(ranges_literal, "series"))),
            ["number"],
            max_ranges,
        )
    )
    return [
        (
            searches[search_idx][1](get_refined_histogram(search_idx))
            if step.zoom
            else step
        )
        for search_idx, step in enumerate(steps)
    ]


def _compute_bins(
    df: DataFrame, group_cols: Sequence[str], max_ranges: int = 0
) -> DataFrame:
    """Compute bins for the first pass, or for a refinement pass whose rows have up to ``max_ranges`` ``zoom`` ranges.

    Each range is split into equal-width bins. Values between two ranges form a single bin that is not searched.
    """
    if max_ranges:
        range_exprs = (
            f"get(zoom[{idx}], range_no - 1) AS {name}"
            for idx, name in enumerate(["low", "high", "parts"])
        )
        bucketed_df = with_bucket(
            df, "range_no", "value", "zoom[0]", max_ranges
        ).selectExpr("*", *range_exprs)
        grouped = bucketed_df.withColumn("part", F.expr(_REFINED_BIN_SQL)).groupBy(
            *group_cols, "range_no", "part"
        )
    else:
        grouped = df.withColumn("part", F.expr(_INITIAL_BIN_SQL)).groupBy(
            *group_cols, "part"
        )
    bin_stats = F.expr(
        "array(min(value), max(value), count(*), sum(value), var_pop(value), count(part)) AS bin"
    )
    return grouped.agg(bin_stats).select(*group_cols, "bin")


def _collect_histograms(bins_df: DataFrame) -> Callable[[int], Histogram]:
    """Collect the bins of a few histograms to the driver and return a lookup by the id in the first column."""
    table = bins_df.toArrow()
    histogram_ids = table[0].to_numpy()
    bin_stats = (
        table["bin"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(histogram_ids), len(Histogram._fields))
    )
    return lambda histogram_id: build_histogram(
        bin_stats[histogram_ids == histogram_id]
    )
