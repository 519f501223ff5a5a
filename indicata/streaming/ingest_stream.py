"""Streaming ingest of the fetch log and a streaming newest-load panel.

Both are Structured Streaming queries over Parquet file sources with
``foreachBatch`` sinks whose writes are idempotent, so a restart from the
checkpoint (which may replay the last micro-batch) never loses or repeats a
load:

* ``stream_ingest_pages`` keeps every fetch attempt it has seen, one folder per
  micro-batch, and a small table of the time span that each batch adds to a
  run. A run is due once a later run has started after its last page, or when
  the input is exhausted; it is then ingested exactly as the batch ingest does.
  Pages that arrive later make their run due again, and it is written anew.
* ``stream_latest_panel`` reduces what each micro-batch brings of the newest load
  seen so far to a part of the wide panel, and ``latest_panel`` merges the parts of
  the newest load. So a batch costs as much as its own rows, however large the
  panel has grown. An older load arriving late changes nothing.

Every micro-batch overwrites its own folder, so a replayed one repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.operators.snapshot import timestamp_literal
from indicata.plans import models
from indicata.settings import checkpoint
from indicata.sources import ingest
from indicata.sources.tables import INDICATORS_SCHEMA, INDICATORS_TABLE, PAGES_SCHEMA, read_stored

#: Size of the files that one micro-batch of observations takes together; a larger file comes alone.
BATCH_BYTES = 64 << 20


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A Parquet table as a file stream, new files first to last.

    A table stored as one file is streamed from its folder with a file-name
    filter (file sources watch folders); a folder table is streamed directly.
    Without ``max_files_per_trigger`` a micro-batch takes files up to ``BATCH_BYTES``.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


SPANS_SCHEMA = "run_id string, first timestamp, last timestamp, batch long"
INGESTED_SCHEMA = "run_id string, batch long"


def ingest_due_runs(spark: SparkSession, state_dir: str, target_dir: str, all_runs: bool = False) -> None:
    """Ingest every run with new pages that a later run has followed (or all runs with new pages).

    How far a run was ingested is recorded afterwards. A stop in between makes
    it due again, and the ingest replaces what it had written.
    """
    spans = read_stored(spark, f"{state_dir}/spans", _schema(SPANS_SCHEMA))
    runs = spans.groupBy("run_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("batch").alias("batch"))
    done = read_stored(spark, f"{state_dir}/ingested", _schema(INGESTED_SCHEMA)).groupBy("run_id").agg(F.max("batch").alias("upto"))
    due = runs.join(done, "run_id", "left").where(F.col("upto").isNull() | (F.col("batch") > F.col("upto")))
    if not all_runs:
        due = due.join(runs.agg(F.max("first").alias("newest")), F.col("last") < F.col("newest"), "left_semi")
    due = checkpoint(due.select("run_id", "batch"))
    if due.isEmpty():
        return
    seen = read_stored(spark, f"{state_dir}/seen_pages", PAGES_SCHEMA)
    ingest.ingest_runs(seen.join(F.broadcast(due), "run_id", "left_semi"), target_dir, replace=True)
    due.write.mode("append").parquet(f"{state_dir}/ingested")


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def stream_ingest_pages(spark: SparkSession, pages_path: str, target_dir: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the fetch log into landing tables under ``target_dir``; return observation rows."""
    state = f"{target_dir}/_stream_state"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        path = f"{state}/seen_pages/batch={epoch_id}"
        batch.write.mode("overwrite").parquet(path)
        span = spark.read.schema(PAGES_SCHEMA).parquet(path).groupBy("run_id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        span.withColumn("batch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(f"{state}/spans")
        ingest_due_runs(spark, state, target_dir)

    query = (stream_table(spark, pages_path, PAGES_SCHEMA, max_files_per_trigger)
             .writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    ingest_due_runs(spark, state, target_dir, all_runs=True)
    return ingest.read_landing(spark, target_dir, INDICATORS_TABLE)


PANEL = "int_country_year_wide"


def _panel_parts(spark: SparkSession, target_dir: str) -> DataFrame:
    """Parts of wide panels with the load (its time in microseconds) that each belongs to."""
    panel = models.int_country_year_wide(models.stage_indicators(spark.createDataFrame([], INDICATORS_SCHEMA)))
    return read_stored(spark, f"{target_dir}/{PANEL}", T.StructType([*panel.schema.fields, T.StructField("load", T.LongType())]))


def latest_panel(spark: SparkSession, target_dir: str) -> DataFrame:
    """The wide panel of the newest load that has been streamed into ``target_dir`` so far."""
    parts = _panel_parts(spark, target_dir)
    newest = parts.agg(F.max("load")).first()[0]
    keys = ["country_code", "year"]
    values = [F.max(c).alias(c) for c in parts.columns if c not in (*keys, "load")]
    return parts.where(F.col("load") == F.lit(newest)).groupBy(*keys).agg(*values)


def stream_latest_panel(spark: SparkSession, indicators_path: str, target_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest-load wide panel under ``target_dir`` while loads stream in; returns it.

    A batch adds a part of the panel if it has rows of a load at least as new as
    the newest seen. The columns are greatest values, so parts of one load merge
    into its panel in any order.
    """
    newest = _panel_parts(spark, target_dir).agg(F.max("load")).first()[0]

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        nonlocal newest
        top = batch.agg(F.unix_micros(F.max("load_ts"))).first()[0]
        if top is None or (newest is not None and top < newest):
            return
        part = models.int_country_year_wide(models.stage_indicators(batch.where(F.col("load_ts") == timestamp_literal(top))))
        part.write.mode("overwrite").parquet(f"{target_dir}/{PANEL}/load={top}/batch={epoch_id}")
        newest = top

    query = (stream_table(spark, indicators_path, INDICATORS_SCHEMA, max_files_per_trigger)
             .writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{target_dir}/_stream_state/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_panel(spark, target_dir)
