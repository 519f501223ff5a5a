"""How likely a country's next row is high risk, validated forward in time.

For every panel year one logistic model is fitted to the rows whose outcome was
known by then: the next row of the same country lies in that year or before. It
forecasts the rows of that year, so no forecast uses a later year, neither as a
feature nor as an outcome. Its probabilities are then drawn towards the share of
high-risk outcomes, as far as that would have improved the forecasts of the year
before; a model that found nothing becomes that share.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.settings import checkpoint

LABEL, PROBABILITY, SHARE = "next_high_risk_flag", "high_risk_probability", "known_share"
#: A country's present scores and those of its previous row, recent growth, and prices.
FEATURES = ["risk_overall_score", "risk_internal_score", "risk_external_score", "lag_risk_overall_score", "gdp_growth", "inflation", "ext_debt_gni"]
THREADS = 4


def outcomes(risk: DataFrame, features: DataFrame) -> DataFrame:
    """Risk scores with model features, the flag of the country's next row, and the year in which that row lies."""
    w = Window.partitionBy("country_code").orderBy("year")
    joined = risk.join(features.select("country_code", "year", "gdp_growth", "inflation", "ext_debt_gni"), ["country_code", "year"])
    return joined.select("country_code", "year", "high_risk_flag", *[c for c in FEATURES if not c.startswith("lag_")],
                         F.lag("risk_overall_score").over(w).alias("lag_risk_overall_score"),
                         F.lead("high_risk_flag").over(w).alias(LABEL), F.lead("year").over(w).alias("known_in"))


def _pipeline(means: dict) -> Pipeline:
    """Fill missing features with their means, and mark them; then fit the model."""
    filled = ", ".join(f"coalesce({c}, double('{float(means[c] or 0.0)!r}')) as _f_{c}, double({c} is null) as _m_{c}" for c in FEATURES)
    fill = SQLTransformer(statement=f"select *, {filled}, double(coalesce(high_risk_flag, 0)) as _f_flag from __THIS__")
    inputs = [*[f"_f_{c}" for c in FEATURES], *[f"_m_{c}" for c in FEATURES], "_f_flag"]
    return Pipeline(stages=[fill, VectorAssembler(inputCols=inputs, outputCol="_features"),
                            LogisticRegression(featuresCol="_features", labelCol=LABEL, regParam=0.01, probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_class")])


def _forecast(rows: DataFrame, year: int) -> DataFrame | None:
    """Raw probabilities for the rows of a year, and the share of high risk among known outcomes; None if there are none."""
    known = rows.where(F.col(LABEL).isNotNull() & (F.col("known_in") <= year))
    about = known.agg(F.count("*").alias("n"), F.avg(LABEL).alias("share"), *[F.avg(c).alias(c) for c in FEATURES]).first()
    now = rows.where(F.col("year") == year)
    if not about["n"]:
        return None
    if about["share"] in (0.0, 1.0):
        return now.withColumn("_raw_p", F.lit(about["share"])).withColumn(SHARE, F.lit(about["share"]))
    fitted = _pipeline(about.asDict()).fit(known)
    return fitted.transform(now).select(*rows.columns, vector_to_array("_p")[1].alias("_raw_p"), F.lit(about["share"]).alias(SHARE))


def forecast_high_risk(risk: DataFrame, features: DataFrame) -> DataFrame:
    """Every risk row with its flag, the flag of the next row, the forecast chance of that, and the share it is measured against.

    The chance is null for years before which no outcome was known.
    """
    rows = checkpoint(outcomes(risk, features))
    years = [r[0] for r in rows.select("year").distinct().orderBy("year").collect()]
    with ThreadPoolExecutor(THREADS) as pool:
        found = [f for f in pool.map(lambda year: _forecast(rows, year), years) if f is not None]
    columns = ["country_code", "year", "high_risk_flag", LABEL]
    if not found:
        return rows.select(*columns, F.lit(None).cast("double").alias(PROBABILITY), F.lit(None).cast("double").alias(SHARE))
    raw = checkpoint(reduce(DataFrame.unionByName, found))
    # Trust in the model: the weight of its deviation from the share that fitted the outcomes known by then best.
    moved, missed = F.col("_raw_p") - F.col(SHARE), F.col(LABEL) - F.col(SHARE)
    gains = raw.where(f"{LABEL} is not null").groupBy("known_in").agg(F.sum(moved * missed).alias("along"), F.sum(moved * moved).alias("size"))
    past = {r["known_in"]: (r["along"], r["size"]) for r in gains.collect()}
    trust = {}
    for year in years:
        along, size = (sum(v[k] for known_in, v in past.items() if known_in <= year) for k in (0, 1))
        trust[year] = min(max(along / size, 0.0), 1.0) if size else 1.0
    weight = F.create_map(*[F.lit(x) for pair in trust.items() for x in pair])[F.col("year")]
    scored = raw.select("country_code", "year", (F.col(SHARE) + weight * moved).alias(PROBABILITY), SHARE)
    return rows.select(*columns).join(scored, ["country_code", "year"], "left")


def validation_error(forecasts: DataFrame) -> DataFrame:
    """Per forecast year: rows with a known outcome, and the mean squared error of the forecasts and of the share alone."""
    known = forecasts.where(F.col(LABEL).isNotNull() & F.col(PROBABILITY).isNotNull())
    square = lambda c: F.avg(F.pow(F.col(c) - F.col(LABEL), 2))
    return known.groupBy("year").agg(F.count("*").alias("n"), square(PROBABILITY).alias("error"), square(SHARE).alias("error_of_share"))
