"""Landing-table schemas and readers.

The two landing tables are append-only: each ingest run adds one load that
shares a ``load_ts`` and a ``run_id``. Readers take the folder that holds the
tables as an argument; nothing here names a particular data folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INDICATORS_TABLE = "raw_indicators_long"
COUNTRY_TABLE = "raw_country_dim"
PAGES_TABLE = "api_pages"
FEED_TABLE = "feed_pages"
POPULATION_TABLE = "population_long"

INDICATORS_SCHEMA = T.StructType([
    T.StructField("country_iso3", T.StringType(), False),
    T.StructField("year", T.LongType(), False),
    T.StructField("indicator_code", T.StringType(), False),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("indicator_name", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("load_ts", T.TimestampType(), False),
    T.StructField("run_id", T.StringType(), False),
])

COUNTRY_SCHEMA = T.StructType([
    T.StructField("country_iso3", T.StringType(), False),
    T.StructField("country_iso2", T.StringType(), True),
    T.StructField("country_name", T.StringType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("income_level", T.StringType(), True),
    T.StructField("lending_type", T.StringType(), True),
    T.StructField("capital_city", T.StringType(), True),
    T.StructField("capital_lat", T.DoubleType(), True),
    T.StructField("capital_lon", T.DoubleType(), True),
    T.StructField("load_ts", T.TimestampType(), False),
    T.StructField("run_id", T.StringType(), False),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("endpoint", T.StringType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("page", T.LongType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("elapsed_ms", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

SCHEMAS = {INDICATORS_TABLE: INDICATORS_SCHEMA, COUNTRY_TABLE: COUNTRY_SCHEMA, PAGES_TABLE: PAGES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (a file or a partitioned folder)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with its declared types; empty if the path does not exist. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path).select(schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if the path does not exist. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INDICATORS_TABLE)


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTRY_TABLE)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAGES_TABLE)



def register_views(spark: SparkSession, data_dir: str, names=(COUNTRY_TABLE, INDICATORS_TABLE, PAGES_TABLE)) -> list[str]:
    """Expose tables of a data folder as temporary views under their names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)
