"""Rebuild the six models in dependency order.

The two staging models are temporary views that find the newest load whenever
they are read, so a load that lands later shows at once. The other four are
written as Parquet tables by full overwrite and read back, so each downstream
model starts from the stored table rather than recomputing its parents, and
lineage is cut at every table. The tables are bucketed by country: the feature
and target windows and the declared key checks then read them without a
shuffle. A rerun, also after a stop, replaces the same tables whole.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from indicata.plans import models

TABLE_MODELS = ["int_country_year_wide", "int_country_year_features", "mart_targets", "mart_risk_scores"]
VIEW_MODELS = ["stg_country", "stg_indicators"]
ORDER = VIEW_MODELS + TABLE_MODELS


def _write_table(df: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Overwrite a model table at ``path`` and read it back.

    With ``buckets`` the table is bucketed and sorted by ``country_code``
    (registered in the session catalog under a name derived from the path), so
    later per-country windows and per-key groupings read it without a shuffle.
    """
    spark = df.sparkSession
    if not buckets:
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    name = "model_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    # Hash-partitioning into as many partitions as buckets sends each bucket to
    # one task, so every bucket is one file instead of one file per task.
    (df.repartition(buckets, "country_code").write.mode("overwrite")
     .bucketBy(buckets, "country_code").sortBy("country_code", "year")
     .option("path", path).saveAsTable(name))
    return spark.table(name)


def create_staging_views(spark: SparkSession, indicators_path: str, countries_path: str) -> None:
    """Define ``stg_indicators`` and ``stg_country`` over the landing tables at the given paths.

    Views defined by a statement list their files and look up the newest load
    on every use; the columns are those of ``models.stage_indicators`` and
    ``models.stage_countries``.
    """
    for name, path, stage in (("stg_indicators", indicators_path, models.stage_indicators), ("stg_country", countries_path, models.stage_countries)):
        source = f"parquet.`{path}`"
        newest = f"select * from {source} where load_ts = (select max(load_ts) from {source})"
        columns = stage(spark.sql(newest)).columns
        shown = ", ".join(STAGED.get(c, c) + f" as {c}" for c in columns)
        spark.sql(f"create or replace temporary view {name} as select {shown} from ({newest}) where country_iso3 is not null")


#: Staged columns that differ from the landing table's.
STAGED = {
    "country_code": "country_iso3",
    "value": "nullif(value, double('NaN'))",
    "date_loaded": "date_from_unix_date(cast(floor(unix_micros(load_ts) / 86400000000) as int))",
}


def materialize_models(spark: SparkSession, indicators_path: str, countries_path: str, target_dir: str) -> dict:
    """Build all six models; returns the stored tables and views by name.

    The four tables are bucketed by country, which is the partitioning the
    feature and target windows and the declared key checks need.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_staging_views(spark, indicators_path, countries_path)
    # A build reads one load throughout, as a literal that reaches the scan.
    stg_i = models.stg_indicators(spark.read.parquet(indicators_path))
    root = target_dir.rstrip("/")
    wide = _write_table(models.int_country_year_wide(stg_i), f"{root}/int_country_year_wide", buckets)
    features = _write_table(models.int_country_year_features(wide), f"{root}/int_country_year_features", buckets)
    targets = _write_table(models.mart_targets(features), f"{root}/mart_targets", buckets)
    mart = _write_table(models.mart_risk_scores(wide), f"{root}/mart_risk_scores", buckets)
    return {"stg_country": spark.table("stg_country"), "stg_indicators": spark.table("stg_indicators"), "int_country_year_wide": wide,
            "int_country_year_features": features, "mart_targets": targets, "mart_risk_scores": mart}


REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("materialization", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def refresh_models(spark: SparkSession, indicators_path: str, countries_path: str, target_dir: str) -> DataFrame:
    """Rebuild the models and report each one's materialization and row count."""
    built = materialize_models(spark, indicators_path, countries_path, target_dir)
    rows = [(name, "view" if name in VIEW_MODELS else "table", int(built[name].count())) for name in ORDER]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
