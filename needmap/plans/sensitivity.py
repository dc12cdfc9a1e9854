"""Sensitivity report that collects the robustness checks and evaluates them against predefined thresholds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needmap.operators import stability
from needmap.plans import ranking, robustness, validation
from needmap.session import run_concurrently, create_local_df, materialize
from needmap.sources.workspace import Workspace

# Lower bounds for a stable section: the rank correlation and the fraction of top areas retained.
MIN_THRESHOLDS = {"rank_spearman": 0.9, "top_overlap_fraction": 0.8}
# Upper bounds: how far one area shifts the unit loading vector, and the share of areas near a published tier break.
MAX_THRESHOLDS = {"loading_shift": 0.05, "published_borderline_share": 0.25}


class Finding(NamedTuple):
    section: str
    subject: str
    metric: str
    value: float | None
    detail: str | None = None


def sensitivity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top_n: int = 10
) -> DataFrame:
    """Publish ``reports/sensitivity``: one row per figure of every stress test, and a verdict on each.

    The sections are the weight grid; the indicator drops; four assumptions, namely the vintage of the data, the policy
    for missing dimensions, the basis of the principal component and the tier boundaries; the outcome correlation; the
    ``top_n`` areas whose outcome departs most from their rank, either way; and the verdicts.
    """
    workspace = Workspace(spark, out_dir)

    def compare_vintages() -> DataFrame:
        return _compute_agreement(
            robustness.vintage_sensitivity(spark, data_dir),
            "score_latest",
            "score_earliest",
            top_n,
        )

    def summarize_pca_basis() -> DataFrame:
        refits = robustness.pca_jackknife(spark, data_dir, workspace.root)
        summary = stability.summarize_jackknife(refits).withColumnRenamed(
            "max_shift", "loading_shift"
        )
        return summary.select(F.lit("loadings"), "*")

    def summarize_tier_boundaries() -> DataFrame:
        by_method = ranking.tier_method_summary(spark, data_dir).groupBy("tier_method")
        shares = by_method.agg(
            F.expr("sum(n_borderline) AS n_borderline"),
            F.expr("sum(n_borderline) / sum(n_areas) AS share"),
        )
        published_expr = (
            "if(tier_method = 'jenks', share, NULL) AS published_borderline_share"
        )
        return shares.selectExpr(
            "tier_method", "n_borderline", "share AS borderline_share", published_expr
        )

    def get_top_residuals() -> DataFrame:
        residuals = validation.outcome_rank_residuals(spark, data_dir)
        top_positive = (
            residuals.where("rank_gap > 0")
            .orderBy(F.desc("rank_gap"), "area")
            .limit(top_n)
        )
        top_negative = (
            residuals.where("rank_gap < 0").orderBy("rank_gap", "area").limit(top_n)
        )
        return top_positive.union(top_negative).select(
            "area", "score_rank", "outcome_rank", "rank_gap"
        )

    sections = {
        "weight_grid": lambda: robustness.weight_sensitivity(
            spark, data_dir, top_n=top_n
        ),
        "indicator_drop": lambda: robustness.leave_one_indicator_out(
            spark, data_dir, top_n=top_n
        ),
        "vintage": compare_vintages,
        "missing_policy": lambda: compute_policy_agreement(
            robustness.missing_policy_sensitivity(spark, data_dir), top_n
        ),
        "pca_basis": summarize_pca_basis,
        "tier_boundaries": summarize_tier_boundaries,
        "outcome_correlation": lambda: validation.outcome_correlation(
            spark, data_dir
        ).select(F.lit("score"), "*"),
        "outcome_residuals": get_top_residuals,
    }
    section_results = run_concurrently(
        spark, *(partial(_collect_findings, *section) for section in sections.items())
    )
    findings = [finding for section in section_results for finding in section]
    schema = (
        "section string, subject string, metric string, value double, detail string"
    )
    report = create_local_df(spark, findings + assess_findings(findings), schema)
    workspace.publish("reports/sensitivity", report.coalesce(1), "csv")
    return report


def compute_policy_agreement(policies: DataFrame, top_n: int) -> DataFrame:
    """Compare the two rankings from ``missing_policy_sensitivity`` as they would be published.

    An excluded area drops out of the top N and the areas below it move up. Only the rank correlation is restricted to
    areas with complete data, because it needs the same areas in both rankings.
    """
    policies = materialize(policies)
    in_top = f"rank_reweighted <= {top_n}"
    published_metrics = policies.groupBy(F.lit("score_excluding").alias("subject")).agg(
        F.expr("count(rank_reweighted) - count(rank_excluding) AS n_excluded"),
        F.expr(f"count_if({in_top} AND rank_excluding IS NULL) AS n_top_excluded"),
        F.expr(f"count_if({in_top} AND rank_excluding <= {top_n}) AS top_overlap"),
        F.expr(
            f"avg(if({in_top}, double(coalesce(rank_excluding <= {top_n}, false)), NULL)) AS top_overlap_fraction"
        ),
        F.expr("max(abs(rank_shift)) AS max_shift"),
        F.expr(
            "min(if(rank_shift IS NULL, NULL, struct(-abs(rank_shift), area))).area AS max_shift_area"
        ),
    )
    correlation = _compute_agreement(
        policies, "score", "score_excluding", top_n
    ).select("subject", "n_compared", "rank_spearman")
    return published_metrics.join(correlation, "subject", "left")


def assess_findings(findings: Sequence[Finding]) -> list[Finding]:
    """Return a verdict for each robustness check, based on its worst metric values, and an overall verdict.

    A check whose metrics are all null is marked ``not assessed`` and does not affect the overall verdict.
    """
    thresholded = [
        finding
        for finding in findings
        if finding.metric in MIN_THRESHOLDS | MAX_THRESHOLDS
    ]
    rows, sensitive_sections = [], []
    for section in dict.fromkeys(finding.section for finding in thresholded):
        non_null = [
            finding
            for finding in thresholded
            if finding.section == section and finding.value is not None
        ]
        passed = []
        for metric in dict.fromkeys(finding.metric for finding in non_null):
            select_worst, prefix = (
                (min, "lowest") if metric in MIN_THRESHOLDS else (max, "highest")
            )
            value, subject = select_worst(
                (finding.value, finding.subject)
                for finding in non_null
                if finding.metric == metric
            )
            rows.append(
                Finding("verdict", section, f"{prefix}_{metric}", value, subject)
            )
            passed.append(
                MIN_THRESHOLDS.get(metric, value)
                <= value
                <= MAX_THRESHOLDS.get(metric, value)
            )
        verdict = (
            (float(all(passed)), "stable" if all(passed) else "sensitive")
            if passed
            else (None, "not assessed")
        )
        rows.append(Finding("verdict", section, "is_stable", *verdict))
        sensitive_sections += [] if all(passed) else [section]
    summary = (
        f"sensitive to {', '.join(sensitive_sections)}"
        if sensitive_sections
        else "stable"
    )
    return [
        *rows,
        Finding(
            "verdict", "overall", "is_stable", float(not sensitive_sections), summary
        ),
    ]


def _compute_agreement(
    scores: DataFrame, base_col: str, variant_col: str, top_n: int
) -> DataFrame:
    pairs = stability.build_ranked_pairs(
        scores.select("area", base_col, variant_col), base_col, [variant_col], "subject"
    )
    return pairs.groupBy("subject").agg(*stability.rank_agreement_metrics(top_n))


def _collect_findings(section: str, measure: Callable[[], DataFrame]) -> list[Finding]:
    """Collect a small DataFrame whose first column is the subject and unpivot it into one finding per metric value."""
    metrics_df = measure()
    return [
        Finding(
            section,
            subject,
            metric,
            *((None, value) if isinstance(value, str | None) else (float(value), None)),
        )
        for subject, *values in sorted(metrics_df.collect())
        for metric, value in zip(metrics_df.columns[1:], values)
    ]
