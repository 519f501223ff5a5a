"""What the risk scores are worth: do they precede shrinking output, and do they depend on the weights?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.operators.ranking import rank_counts
from indicata.plans import panel_spec as spec

#: The scores as built and the weighted ones.
SCORES = ["risk_internal_score", "risk_external_score", "risk_overall_score",
          "risk_internal_weighted", "risk_external_weighted", "risk_overall_weighted"]


def share_at_least(scores: Column, threshold: float) -> Column:
    """Share of all weightings under which the weighted mean of ``scores`` reaches ``threshold``.

    ``scores`` is a sorted array without nulls. Weights are at least 0 and sum to
    1, all equally likely. The share is exact: that of neighbouring scores
    ``a..b`` is a mean of the shares without ``a`` and without ``b``, weighted by
    how far ``b`` lies above the threshold and ``a`` below it.
    """
    t = F.lit(float(threshold))

    def longer(shares: Column, length: Column) -> Column:
        def share(i: Column) -> Column:
            low, high = F.get(scores, i), F.get(scores, i + length - 1)
            mixed = ((high - t) * F.get(shares, i + 1) + (t - low) * F.get(shares, i)) / (high - low)
            return F.when(low >= t, F.lit(1.0)).when(high < t, F.lit(0.0)).otherwise(mixed)

        return F.transform(F.sequence(F.lit(0), F.size(scores) - length), share)

    single = F.transform(scores, lambda s: (s >= t).cast("double"))
    lengths = F.when(F.size(scores) > 1, F.sequence(F.lit(2), F.size(scores))).otherwise(F.array().cast("array<int>"))
    return F.get(F.aggregate(lengths, single, longer), F.lit(0))


def weight_sensitivity(subscores: DataFrame, mart: DataFrame, min_components: int = spec.MIN_COMPONENTS) -> DataFrame:
    """Each risk row's band beside the shares of all weightings that would make it low, medium or high.

    The shares are null for rows with fewer than ``min_components`` subscores.
    """
    present = F.array_sort(F.array_compact(F.array(*spec.RISK_COMPONENTS)))
    shares = subscores.select("country_code", "year", F.when(F.size(present) >= min_components, present).alias("_present")).select(
        "country_code", "year", share_at_least(F.col("_present"), spec.MEDIUM_RISK_THRESHOLD).alias("_medium"),
        share_at_least(F.col("_present"), spec.HIGH_RISK_THRESHOLD).alias("_high"))
    return mart.join(shares, ["country_code", "year"], "left").select(
        "country_code", "year", "overall_components", "risk_band", (1 - F.col("_medium")).alias("low_share"),
        (F.col("_medium") - F.col("_high")).alias("medium_share"), F.col("_high").alias("high_share"))


def score_validation(targets: DataFrame, mart: DataFrame, weighted: DataFrame, high: float = spec.HIGH_RISK_THRESHOLD) -> DataFrame:
    """Per score and year, how well the score tells the rows whose next year's output per person shrinks.

    ``auc`` is the share of all pairs of a shrinking and a growing row in which the
    shrinking one scores higher, equal scores counting half. It comes from the
    counts of each distinct score, so no pairs are formed and no year is sorted
    in one task.
    """
    keys = ["country_code", "year"]
    rows = targets.select(*keys, (F.col(spec.TARGET) < 0).cast("long").alias("event"))
    rows = rows.join(mart.select(*keys, *SCORES[:3]), keys, "left").join(weighted.select(*keys, *SCORES[3:]), keys, "left")
    long = rows.unpivot(["year", "event"], SCORES, "score", "value").withColumn("value", F.round("value", 6))
    tallies = long.groupBy("score", "year", "value").agg(F.count("value").alias("n"), F.sum(F.when(F.col("value").isNotNull(), F.col("event")).otherwise(0)).alias("events"))
    ranked = rank_counts(tallies.where("value is not null").withColumn("others", F.col("n") - F.col("events")), ["score", "year"], "value", "others")
    joined = tallies.join(ranked, ["score", "year", "value"], "left")
    is_high = F.col("value") >= high
    won = F.sum(F.col("events") * (F.col("_before") + F.col("_same") / 2))
    total, events = F.sum("n"), F.sum("events")
    count_high = lambda c: F.coalesce(F.sum(F.when(is_high, F.col(c))), F.lit(0)).cast("long")
    return joined.groupBy("score", "year").agg(total.alias("n"), events.alias("events"), count_high("n").alias("high_risk"), count_high("events").alias("high_risk_events"),
                                               F.try_divide(won, events * (total - events)).alias("auc"))
