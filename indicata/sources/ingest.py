"""Ingest runs from the fetch log into the two append-only landing tables.

Per run: parse the counted pages, drop aggregate areas from the dimension,
keep observations of the requested codes and years whose entity is a kept
dimension entity of the same run (a left-semi join), stamp every row with the
run's ``run_id`` and ``load_ts`` (its earliest fetch), and append.

A run is appended only when every page was counted and every country item has
an id; otherwise it appends nothing to either table.

What is known of whole runs (one short row each) is broadcast to the rows of the
runs. A shuffle by ``run_id`` would send all rows of a run to one task.

Landing tables are written partitioned by ``run_id`` and ``version``: one folder
per load and ingest, so reading one load (the staging layer's newest-load filter)
prunes the others. Country rows are written before observation rows, and one
small write to the loads manifest then records the new version of both. Readers
see each run's recorded version only. A stop at any point before that record
changes nothing that is visible, and the next ingest writes the run again.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.functions.columns import to_whole_number, url_host
from indicata.plans import panel_spec as spec
from indicata.settings import checkpoint
from indicata.sources import pages as pg
from indicata.sources.tables import COUNTRY_SCHEMA, COUNTRY_TABLE, INDICATORS_SCHEMA, INDICATORS_TABLE, SCHEMAS, read_stored


# ------------------------------------------------------------------ ingest steps

def exclude_aggregates(df: DataFrame, region_id: str = "_region_id") -> DataFrame:
    """Drop dimension rows whose region id is exactly the text 'NA' (a missing id is kept)."""
    return df.where(~F.col(region_id).eqNullSafe(F.lit("NA")))


def prepare(api_pages: DataFrame) -> dict:
    """Parse a fetch log once: attempts, counted item texts, parsed items, run outcomes.

    The slim attempts table (no bodies) and the parsed country items are
    checkpointed, since several outputs read them; observation items are parsed
    once per use from the counted item texts.
    """
    att = checkpoint(pg.attempts(api_pages))
    counted = pg.counted_items(att)
    countries = checkpoint(pg.parse_countries(counted))
    observations = pg.parse_observations(counted)
    loads = pg.run_loads(api_pages, att)
    missing_id = (countries.where(F.col("country_iso3").isNull())
                  .select("run_id").distinct().withColumn("_bad_item", F.lit(True)))
    outcomes = (loads.join(missing_id, "run_id", "left")
                .select("run_id", "load_ts", (F.col("pages_ok") & F.col("_bad_item").isNull()).alias("ok")))
    return {"attempts": att, "countries": countries, "observations": observations, "outcomes": outcomes}


def run_outcomes(api_pages: DataFrame, prepared: dict | None = None) -> DataFrame:
    """Per run: ``load_ts`` and ``ok`` (all pages counted, all country items with an id)."""
    return (prepared or prepare(api_pages))["outcomes"]


def _stamped(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    good = outcomes.where(F.col("ok")).select("run_id", "load_ts")
    return rows.join(F.broadcast(good), "run_id")


def country_rows(api_pages: DataFrame, outcomes: DataFrame | None = None, prepared: dict | None = None) -> DataFrame:
    """Dimension rows of successful runs, aggregates removed, stamped."""
    prepared = prepared or prepare(api_pages)
    outcomes = outcomes if outcomes is not None else prepared["outcomes"]
    kept = exclude_aggregates(prepared["countries"])
    return _stamped(kept, outcomes).select(*[F.col(f.name).cast(f.dataType) for f in COUNTRY_SCHEMA.fields])


def _classified_observations(prepared: dict, outcomes: DataFrame, codes, start_year: int,
                             end_year: int) -> DataFrame:
    parsed = _stamped(prepared["observations"], outcomes)
    known = (country_rows(None, outcomes, prepared).select("run_id", "country_iso3").distinct()
             .withColumn("_is_known", F.lit(True)))
    joined = parsed.join(known, ["run_id", "country_iso3"], "left")
    reason = (F.when(F.col("country_iso3").isNull() | F.col("indicator_code").isNull() | F.col("year").isNull(),
                     F.lit("missing_key"))
              .when(~F.col("year").between(start_year, end_year) | ~F.col("indicator_code").isin(list(codes)),
                    F.lit("out_of_range"))
              .when(F.col("_is_known").isNull(), F.lit("unknown_entity")))
    return joined.withColumn("reason", reason)


def observation_rows(api_pages: DataFrame, outcomes: DataFrame | None = None, codes=None,
                     start_year: int = spec.START_YEAR, end_year: int = spec.END_YEAR,
                     prepared: dict | None = None) -> DataFrame:
    """Typed observation rows of successful runs that pass every filter, stamped."""
    prepared = prepared or prepare(api_pages)
    outcomes = outcomes if outcomes is not None else prepared["outcomes"]
    classified = _classified_observations(prepared, outcomes, codes or spec.PANEL_CODES, start_year, end_year)
    return (classified.where(F.col("reason").isNull())
            .select(*[F.col(f.name).cast(f.dataType) for f in INDICATORS_SCHEMA.fields]))


def observation_rejects(api_pages: DataFrame, outcomes: DataFrame | None = None, codes=None,
                        start_year: int = spec.START_YEAR, end_year: int = spec.END_YEAR,
                        prepared: dict | None = None) -> DataFrame:
    """Items of successful runs that are not appended, with the first reason."""
    prepared = prepared or prepare(api_pages)
    outcomes = outcomes if outcomes is not None else prepared["outcomes"]
    classified = _classified_observations(prepared, outcomes, codes or spec.PANEL_CODES, start_year, end_year)
    return classified.where(F.col("reason").isNotNull()).select(
        "run_id", "page", "country_iso3", F.col("_date").alias("date"), "indicator_code", "reason")


# ------------------------------------------------------------------ appends

def enforce_required(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fail the write when a required column holds NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


MANIFEST = "_loads"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("load_ts", T.TimestampType()), T.StructField("rows_appended", T.LongType()),
    T.StructField("recorded", T.LongType()),
])


def recorded_loads(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """(run_id, load_ts, rows_appended, version) of the runs that a landing table holds, by their latest record."""
    rows = read_stored(spark, f"{target_dir.rstrip('/')}/{MANIFEST}", MANIFEST_SCHEMA).where(F.col("table_name") == table)
    latest = rows.groupBy("run_id").agg(F.max_by(F.struct("load_ts", "rows_appended", F.col("recorded").alias("version")), "recorded").alias("_load"))
    return latest.select("run_id", "_load.*").where(F.col("load_ts").isNotNull())


def _every_version(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("version", T.LongType())])
    return read_stored(spark, f"{target_dir.rstrip('/')}/{table}", schema)


def read_landing(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """The recorded runs of a landing table; an empty typed table when nothing was appended."""
    recorded = recorded_loads(spark, target_dir, table).select("run_id", "version")
    return _every_version(spark, target_dir, table).join(F.broadcast(recorded), ["run_id", "version"], "left_semi").select(SCHEMAS[table].names)


def read_newest_load(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """Rows of a landing table's newest load, read through the manifest.

    The newest ``load_ts`` and its run ids come from the small manifest; the
    table read is then filtered on the partition column, so only that load's
    folder is listed and scanned.
    """
    loads = recorded_loads(spark, target_dir, table).where("rows_appended > 0")
    newest = loads.agg(F.max("load_ts").alias("load_ts"))
    runs = loads.join(newest, "load_ts", "left_semi").select("run_id", "version").collect()
    chosen = reduce(Column.__or__, [(F.col("run_id") == r["run_id"]) & (F.col("version") == r["version"]) for r in runs], F.lit(False))
    return _every_version(spark, target_dir, table).where(chosen).select(SCHEMAS[table].names)


def write_runs(rows: DataFrame, target_dir: str, table: str, version: int) -> None:
    """Write a new version of the runs in ``rows``; readers see it once it is recorded."""
    (enforce_required(rows, SCHEMAS[table]).withColumn("version", F.lit(version)).write.mode("append")
     .partitionBy("run_id", "version").parquet(f"{target_dir.rstrip('/')}/{table}"))


def record_runs(outcomes: DataFrame, target_dir: str, tables_: list[str], version: int) -> DataFrame:
    """Record a version of all tables of the given runs in one write; returns what was recorded.

    ``outcomes`` has ``run_id``, ``load_ts`` and ``ok``. A failed run is recorded
    without a load time, which hides rows that an earlier ingest of it left.
    """
    spark, root = outcomes.sparkSession, target_dir.rstrip("/")
    parts = []
    for table in tables_:
        # Counting by the partition column reads no data, only the files' footers.
        stored = _every_version(spark, target_dir, table).where(F.col("version") == version).select("run_id")
        counts = stored.join(F.broadcast(outcomes.where("ok").select("run_id")), "run_id", "left_semi").groupBy("run_id").count()
        parts.append(outcomes.join(counts, "run_id", "left").select(
            F.lit(table).alias("table_name"), "run_id", F.when(F.col("ok"), F.col("load_ts")).alias("load_ts"),
            F.when(F.col("ok"), F.coalesce("count", F.lit(0))).otherwise(0).cast("long").alias("rows_appended"),
            F.lit(version).alias("recorded")))
    records = checkpoint(reduce(DataFrame.unionByName, parts))
    records.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return records


def ingest_runs(api_pages: DataFrame, target_dir: str, codes=None, start_year: int = spec.START_YEAR,
                end_year: int = spec.END_YEAR, replace: bool = False) -> DataFrame:
    """Ingest every run of the fetch log into ``target_dir``; report per run and table.

    Both tables' rows share the run's ``run_id`` and ``load_ts``. Failed runs
    append nothing. Runs that are already recorded add no rows; with ``replace``
    they are written anew, for runs that have received more pages.
    """
    spark, names = api_pages.sparkSession, [COUNTRY_TABLE, INDICATORS_TABLE]
    prepared = prepare(api_pages)
    outcomes = checkpoint(prepared["outcomes"])
    fresh = outcomes
    if not replace:
        fresh = checkpoint(outcomes.join(recorded_loads(spark, target_dir, INDICATORS_TABLE), "run_id", "left_anti"))
    version = time.time_ns()
    write_runs(country_rows(api_pages, fresh, prepared), target_dir, COUNTRY_TABLE, version)
    write_runs(observation_rows(api_pages, fresh, codes, start_year, end_year, prepared), target_dir, INDICATORS_TABLE, version)
    appended = record_runs(fresh, target_dir, names, version).select("run_id", "table_name", "rows_appended")
    every = outcomes.withColumn("table_name", F.explode(F.array(*map(F.lit, names))))
    return every.join(appended, ["run_id", "table_name"], "left").select(
        "run_id", "table_name", F.when(F.col("ok"), F.lit("appended")).otherwise(F.lit("failed")).alias("outcome"),
        F.coalesce("rows_appended", F.lit(0)).alias("rows_appended"), F.when(F.col("ok"), F.col("load_ts")).alias("load_ts"))


def ingest_saved_feed(feed_pages: DataFrame, target_dir: str, attempts: int = 2) -> DataFrame:
    """Ingest a saved feed as a fetch would see it; report pages, retries and rows per run and table.

    Every page is requested until an attempt succeeds, ``attempts`` times at
    most; the nth request gets the answer of attempt n (of several, the one with
    the smallest ``fetch_id``). The first element of page 1 names the number of
    pages; a missing page, or a page 1 without that number, fails the run.
    Pages beyond that number are not fetched.
    """
    one = Window.partitionBy("run_id", "endpoint", "page", "attempt").orderBy("fetch_id")
    answers = feed_pages.where(F.col("attempt").between(1, attempts)).withColumn("_n", F.row_number().over(one)).where("_n = 1").drop("_n")
    meta = F.get(pg.envelope(F.col("body")), F.lit(0))
    first = answers.where(pg.is_successful(F.col("status"), F.col("body")) & (F.col("page") == 1))
    first = first.groupBy("run_id", "endpoint").agg(F.min_by(meta, "attempt").alias("_meta"))
    named = first.select("run_id", "endpoint", to_whole_number(F.get_json_object("_meta", "$.pages")).alias("pages")).where("pages >= 1")
    ends = feed_pages.select("run_id").distinct().withColumn("endpoint", F.explode(F.array(F.lit(pg.COUNTRY_ENDPOINT), F.lit(pg.INDICATOR_ENDPOINT))))
    wanted = ends.join(named, ["run_id", "endpoint"], "left").withColumn("page", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("pages", F.lit(1)))))
    # A page that nobody answered, and page 1 of an endpoint without a page count, count as failed attempts.
    asked = wanted.join(answers, ["run_id", "endpoint", "page"], "left")
    body = F.when(F.col("pages").isNotNull(), F.col("body"))
    started = F.min("fetched_at").over(Window.partitionBy("run_id"))
    log = asked.select("fetch_id", "run_id", "endpoint", "url", "page", F.coalesce("attempt", F.lit(1)).alias("attempt"), "status",
                       F.coalesce("fetched_at", started).alias("fetched_at"), "elapsed_ms", body.alias("body"))
    report = ingest_runs(log, target_dir)
    ok = F.max(pg.is_successful(F.col("status"), F.col("body")) & (F.col("attempt") == 1))
    pages = log.groupBy("run_id", "endpoint", "page").agg(ok.alias("at_once")).groupBy("run_id", "endpoint").agg(
        F.count("*").alias("pages"), F.count_if(~F.col("at_once")).alias("retried_pages"))
    table = F.when(F.col("endpoint") == pg.COUNTRY_ENDPOINT, COUNTRY_TABLE).otherwise(INDICATORS_TABLE)
    counted = lambda c: F.when(F.col("outcome") == "appended", F.col(c)).otherwise(0).alias(c)
    return report.join(pages.withColumn("table_name", table), ["run_id", "table_name"]).select(
        "run_id", "table_name", "outcome", counted("pages"), counted("retried_pages"), "rows_appended", "load_ts")


def run_report(api_pages: DataFrame) -> DataFrame:
    """Attempts, retries, failed pages and items per run and endpoint."""
    att = checkpoint(pg.attempts(api_pages))
    items = F.from_json(F.col("_items"), pg.ENVELOPE)
    counted = pg.counted_items(att).select(
        "run_id", "endpoint", "page",
        F.when(items.isNotNull(), F.size(items)).otherwise(F.lit(0)).cast("long").alias("_n_items"))
    per_page = att.groupBy("run_id", "endpoint", "page").agg(
        F.count(F.lit(1)).alias("_attempts"), F.count_if(F.col("_ok")).alias("_oks"),
        F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
    per_page = per_page.join(counted, ["run_id", "endpoint", "page"], "left")
    summary = per_page.groupBy("run_id", "endpoint").agg(
        F.sum("_attempts").cast("long").alias("attempts"),
        F.count(F.lit(1)).cast("long").alias("pages"),
        (F.sum("_attempts") - F.sum("_oks")).cast("long").alias("failed_attempts"),
        F.count_if(F.col("_attempts") > 1).cast("long").alias("retried_pages"),
        F.count_if(F.col("_oks") == 0).cast("long").alias("failed_pages"),
        F.coalesce(F.sum("_n_items"), F.lit(0)).cast("long").alias("items"),
        F.min("_first").alias("first_fetch"), F.max("_last").alias("last_fetch"))
    run_ok = summary.groupBy("run_id").agg((F.sum("failed_pages") == 0).alias("run_ok"))
    return summary.join(run_ok, "run_id")


def fetch_latency_summary(api_pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run and endpoint: attempt latency quantiles, timeouts and where retries went.

    ``p50_elapsed_ms`` and ``p90_elapsed_ms`` come from a quantile sketch (rank
    error at most 1 / accuracy of the attempts); ``timeouts`` counts attempts
    with no status; ``retries`` counts attempts after the first of their page and
    ``retries_other_host`` those sent to a different host than the page's first
    attempt (for instance a mirror).
    """
    w = Window.partitionBy("run_id", "endpoint", "page").orderBy("attempt", "fetch_id")
    att = api_pages.select("fetch_id", "run_id", "endpoint", "page", "attempt", "status", "elapsed_ms",
                           url_host("url").alias("_host")).withColumn("_first_host", F.first("_host").over(w))
    return att.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.percentile_approx("elapsed_ms", 0.5, accuracy).cast("long").alias("p50_elapsed_ms"),
        F.percentile_approx("elapsed_ms", 0.9, accuracy).cast("long").alias("p90_elapsed_ms"),
        F.max("elapsed_ms").cast("long").alias("max_elapsed_ms"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if((F.col("attempt") > 1) & ~F.col("_host").eqNullSafe(F.col("_first_host"))).alias("retries_other_host"))
