"""Rank and tier stability across scoring variants. All variants share one query plan, keyed by a label column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.functions.numeric import pearson_corr
from needmap.kernels.components import leave_one_out_components
from needmap.operators.frames import unpivot_columns
from needmap.operators.histograms import unpivot_to_series, run_searches
from needmap.operators.ranks import bucket_search, with_ranks
from needmap.operators.scoring import IndexFit
from needmap.operators.tiers import Tiering
from needmap.session import materialize
from needmap.specs import Dimension

# Loading shifts that differ by less than this are treated as ties.
SHIFT_TOLERANCE = 1e-12


def build_ranked_pairs(
    df: DataFrame,
    base_col: str,
    variants: Sequence[str],
    label_col: str,
    key: str = "area",
    same_rows: bool = False,
) -> DataFrame:
    """Pair each score column in ``variants`` with ``base_col``, ranking only the rows where both are non-null.

    The base and variant scores are returned as ``before`` and ``after``, along with the ``with_ranks`` columns. Set
    ``same_rows`` if all columns are known to score the same rows, to rank the base once instead of once per variant.
    """
    scores = {name: F.col(f"`{name}`") for name in variants}
    before = F.col(f"`{base_col}`")
    if not same_rows:
        pairs_df = unpivot_columns(
            df, [key, before.alias("before")], scores, label_col, "after"
        )
        return with_ranks(
            pairs_df.dropna(subset=["before", "after"]),
            ["before", "after"],
            {label_col: variants},
            key,
        )
    searches = [(series_id, bucket_search(df)) for series_id in range(1 + len(scores))]
    base_layout, *variant_layouts = run_searches(
        unpivot_to_series(df, [before, *scores.values()]), searches
    )
    ranked_df = with_ranks(
        df.withColumn("before", before).dropna(subset="before"),
        ["before"],
        key=key,
        layouts=[base_layout],
    )
    id_cols = [key, *(name for name in ranked_df.columns if name not in df.columns)]
    return with_ranks(
        unpivot_columns(ranked_df, id_cols, scores, label_col, "after"),
        ["after"],
        {label_col: variants},
        key,
        variant_layouts,
    )


def rank_agreement_metrics(top_n: Column | int, key: str = "area") -> list[Column]:
    """Return rank agreement aggregates for the output of ``build_ranked_pairs``.

    Ties at the cutoff are included, so the overlap can exceed ``top_n``.
    """
    overlap = F.count_if(F.greatest("before_rank", "after_rank") <= top_n)
    shift = F.abs(F.col("before_rank") - F.col("after_rank"))
    return [
        F.count("*").alias("n_compared"),
        pearson_corr("before_mid_rank", "after_mid_rank").alias("rank_spearman"),
        F.var_samp("before").alias("variance_base"),
        F.var_samp("after").alias("variance_variant"),
        F.expr("avg(abs(before - after)) AS mean_abs_diff"),
        overlap.alias("top_overlap"),
        (overlap / top_n).alias("top_overlap_fraction"),
        F.max(shift).alias("max_shift"),
        F.min(F.struct(-shift, key))[key].alias(f"max_shift_{key}"),
    ]


def shortlist_agreement_metrics(n_quantiles: int) -> list[Column]:
    """Return aggregates comparing the top ``1 / n_quantiles`` of each ranking from ``build_ranked_pairs``."""
    top_n = f"(before_count + {n_quantiles - 1}) div {n_quantiles}"
    in_base_top = f"before_rank <= {top_n}"
    in_variant_top = f"after_rank <= {top_n}"
    metric_exprs = (
        "count(*) AS n_compared",
        f"max({top_n}) AS top_n",
        f"count_if({in_base_top}) AS n_base",
        f"count_if({in_variant_top}) AS n_variant",
        f"count_if({in_base_top} AND {in_variant_top}) AS n_both",
        f"try_divide(count_if({in_base_top} AND {in_variant_top}), count_if({in_base_top} OR {in_variant_top})) AS jaccard",
    )
    return list(map(F.expr, metric_exprs))


def build_tier_pairs(
    df: DataFrame,
    base_col: str,
    tierings: Mapping[str, Tiering],
    label_col: str,
    key: str = "area",
) -> DataFrame:
    """Pair the tier number of ``base_col`` (``before``) with that of each score column in ``tierings`` (``after``).

    Rows where either tier is null are dropped.
    """
    tier_numbers = {
        name: tiering.number(F.col(f"`{name}`")) for name, tiering in tierings.items()
    }
    return unpivot_columns(
        df,
        [key, tier_numbers[base_col].alias("before")],
        tier_numbers,
        label_col,
        "after",
    ).dropna(subset=["before", "after"])


def tier_change_metrics() -> list[Column]:
    """Return tier change aggregates for the output of ``build_tier_pairs``."""
    metric_exprs = (
        "count(*) AS n_compared",
        "count_if(after > before) AS n_up",
        "count_if(after < before) AS n_down",
        "count_if(after != before) AS n_changed",
        "1 - count_if(after != before) / count(*) AS stable_fraction",
    )
    return list(map(F.expr, metric_exprs))


def jackknife(
    df: DataFrame, fit: IndexFit, dimension: Dimension, key: str = "area"
) -> DataFrame:
    """Compute the leave-one-out ``loadings``, ``variance_explained`` and ``loading_shift`` for each fitted row.

    Each refit is a rank-one downdate of the full fit, so the cost is linear in the row count. The result is empty if
    fewer than three rows were fitted.
    """
    component = fit.component(dimension)
    scatter = np.array(component.scatter)
    full_loadings = np.array(component.loadings)
    n_fit = component.n_fit

    @F.arrow_udf(
        "loadings array<double>, variance_explained double, loading_shift double"
    )
    def refit(deviations: pa.Array) -> pa.Array:
        n_features = len(scatter)
        loadings, variance_ratio = leave_one_out_components(
            deviations.flatten().to_numpy().reshape(-1, n_features), scatter, n_fit
        )
        fields = {
            "loadings": pa.ListArray.from_arrays(
                np.arange(0, loadings.size + 1, n_features), loadings.ravel()
            ),
            "variance_explained": pa.array(variance_ratio, from_pandas=True),
            "loading_shift": pa.array(np.linalg.norm(loadings - full_loadings, axis=1)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    centred_df = df.select(key, F.array(*fit.deviations(dimension)).alias("deviations"))
    complete_df = centred_df.where(
        F.forall("deviations", F.isnotnull) & F.lit(n_fit >= 3)
    )
    refits_df = materialize(
        complete_df.select(key, refit("deviations").alias("refit")).select(
            key, "refit.*"
        )
    )
    max_shift = refits_df.agg(F.max("loading_shift")).collect()[0][0] or 0.0
    max_shift_key = (
        refits_df.where(F.col("loading_shift") > max_shift - SHIFT_TOLERANCE)
        .agg(F.min(key))
        .collect()[0][0]
    )
    return refits_df.withColumn(
        "most_influential", F.col(key).eqNullSafe(max_shift_key)
    )


def summarize_jackknife(refits_df: DataFrame, key: str = "area") -> DataFrame:
    """Aggregate the loading shifts from ``jackknife`` into a single summary row."""
    return refits_df.selectExpr(
        "count(*) AS n_refits",
        "avg(loading_shift) AS mean_shift",
        "max(loading_shift) AS max_shift",
        "stddev_samp(loading_shift) AS std_shift",
        f"max(if(most_influential, `{key}`, NULL)) AS most_influential",
    )
