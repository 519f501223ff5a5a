"""Risk blocks, overall score, flag and band; and the weighted variant.

Block scores are the mean of the subscores that are present, so a missing
input lowers coverage instead of counting as zero. The overall score is the
mean of the block scores (not of the five subscores). Flag and band are gated
on coverage; thresholds apply to unrounded values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.functions.columns import safe_divide
from indicata.plans import panel_spec as spec


def present_count(cols) -> Column:
    """Number of non-NULL columns, as bigint."""
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("long") for c in cols])


def mean_of_present(cols, count: Column) -> Column:
    """Sum of the non-NULL columns over their count; NULL when none."""
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in cols])
    return safe_divide(total, count)


def coverage_counts(scored: DataFrame, internal=None, external=None) -> DataFrame:
    """Non-NULL subscores per block (internal 0-2, external 0-3) and overall."""
    internal = internal or spec.INTERNAL_BLOCK
    external = external or spec.EXTERNAL_BLOCK
    return (scored.withColumn("internal_components", present_count(internal))
            .withColumn("external_components", present_count(external))
            .withColumn("overall_components", F.col("internal_components") + F.col("external_components")))


def block_scores(df: DataFrame, internal=None, external=None) -> DataFrame:
    """Mean of the present subscores in each block; NULL when a block has none."""
    internal = internal or spec.INTERNAL_BLOCK
    external = external or spec.EXTERNAL_BLOCK
    return (df.withColumn("risk_internal_score", mean_of_present(internal, F.col("internal_components")))
            .withColumn("risk_external_score", mean_of_present(external, F.col("external_components"))))


def overall_score(df: DataFrame) -> DataFrame:
    """Mean of the present block scores (not of the subscores)."""
    blocks = ["risk_internal_score", "risk_external_score"]
    return df.withColumn("risk_overall_score", mean_of_present(blocks, present_count(blocks)))


def high_risk_flag(df: DataFrame, threshold: float = spec.HIGH_RISK_THRESHOLD,
                   min_components: int = spec.MIN_COMPONENTS) -> DataFrame:
    """NULL under ``min_components`` subscores, else 1 from ``threshold`` up, else 0."""
    return df.withColumn("high_risk_flag",
                         F.when(F.col("overall_components") < min_components, F.lit(None).cast("long"))
                         .when(F.col("risk_overall_score") >= threshold, F.lit(1).cast("long"))
                         .otherwise(F.lit(0).cast("long")))


def risk_band(df: DataFrame, cuts=(spec.MEDIUM_RISK_THRESHOLD, spec.HIGH_RISK_THRESHOLD),
              min_components: int = spec.MIN_COMPONENTS) -> DataFrame:
    """'Insufficient data' under ``min_components``, else 'High', 'Medium' or 'Low' by the cuts."""
    medium, high = cuts
    score = F.col("risk_overall_score")
    return df.withColumn("risk_band",
                         F.when(F.col("overall_components") < min_components, F.lit("Insufficient data"))
                         .when(score >= high, F.lit("High"))
                         .when(score >= medium, F.lit("Medium"))
                         .otherwise(F.lit("Low")))


def risk_blocks(scored: DataFrame, internal=None, external=None,
                high: float = spec.HIGH_RISK_THRESHOLD, medium: float = spec.MEDIUM_RISK_THRESHOLD,
                min_components: int = spec.MIN_COMPONENTS) -> DataFrame:
    """Coverage counts, block and overall scores, high-risk flag and band."""
    return (scored
            .transform(lambda d: coverage_counts(d, internal, external))
            .transform(lambda d: block_scores(d, internal, external))
            .transform(overall_score)
            .transform(lambda d: high_risk_flag(d, high, min_components))
            .transform(lambda d: risk_band(d, (medium, high), min_components)))


def weighted_mean_of_present(weights: dict) -> Column:
    """Sum of weight * value over present values, divided by their weights."""
    num = reduce(lambda a, b: a + b,
                 [F.coalesce(F.lit(w) * F.col(c), F.lit(0.0)) for c, w in weights.items()])
    den = reduce(lambda a, b: a + b,
                 [F.when(F.col(c).isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for c, w in weights.items()])
    return safe_divide(num, den)


def weighted_internal(scored: DataFrame, debt_weight: float = 0.7, stress_weight: float = 0.3) -> DataFrame:
    """Internal risk as 70% public debt and 30% macro stress.

    ``scored`` holds ``gov_debt_score``, ``inflation_score`` and
    ``growth_score`` (low growth is stress). Macro stress is the mean of the
    present inflation and growth scores; the result is NULL without debt or
    without any stress input.
    """
    stress = mean_of_present(["inflation_score", "growth_score"],
                             present_count(["inflation_score", "growth_score"]))
    return (scored.withColumn("macro_stress", stress)
            .withColumn("risk_internal_weighted",
                        F.lit(debt_weight) * F.col("gov_debt_score") + F.lit(stress_weight) * F.col("macro_stress")))


EXTERNAL_WEIGHTS = {"ext_debt_score": 0.4, "debt_service_score": 0.4, "reserves_score": 0.2}


def weighted_external(scored: DataFrame, weights: dict | None = None, min_present: int = 2) -> DataFrame:
    """External risk as a weighted mean renormalised over present subscores."""
    weights = weights or EXTERNAL_WEIGHTS
    present = present_count(list(weights))
    return (scored.withColumn("external_present", present)
            .withColumn("risk_external_weighted",
                        F.when(F.col("external_present") >= min_present, weighted_mean_of_present(weights))))


def weighted_flags(df: DataFrame, threshold: float = spec.HIGH_RISK_THRESHOLD) -> DataFrame:
    """Overall weighted score (half of each block), three flags, coverage flag."""
    internal, external = F.col("risk_internal_weighted"), F.col("risk_external_weighted")

    def flag(c: Column) -> Column:
        return F.when(c >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("long")

    return (df.withColumn("risk_overall_weighted", F.lit(0.5) * internal + F.lit(0.5) * external)
            .withColumn("high_internal_risk_flag", flag(internal))
            .withColumn("high_external_risk_flag", flag(external))
            .withColumn("high_overall_risk_flag", flag(F.col("risk_overall_weighted")))
            .withColumn("coverage_flag",
                        F.when(internal.isNull() | external.isNull(), F.lit("LOW_COVERAGE")).otherwise(F.lit("OK"))))
