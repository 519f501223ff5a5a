"""Risk scores that follow ingest runs while their pages arrive.

Several runs can be open at once, pause, and end in another order than they
began. For each run a streaming state remembers which pages have a good answer
and how many the feed announced. A run is reported when its last page has come,
or when it has been silent for long (its page count was wrong, or it failed).
Each report ingests the run from the fetch log as it stands at that moment, and
if that changes the newest load, new scores are published. More pages of a run
that was ingested before make it due again, and its load is replaced.

The state only decides when to ingest. What a run holds always comes from the
log, so the scores don't depend on how the stream is cut into batches, and a
batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from indicata.functions.columns import to_whole_number
from indicata.plans import models
from indicata.settings import checkpoint
from indicata.sources import ingest, pages, releases
from indicata.sources.tables import INDICATORS_TABLE, read_stored

EVENTS = "run_id string, endpoint string, page long, ok boolean, pages long, fetched_at timestamp"
INGESTED = "run_id string, attempts long"
#: How much later than others an attempt may arrive, and how long a run may be silent before it is taken as ended.
LATENESS, SILENCE_MS = "10 minutes", 6 * 3600 * 1000


def attempt_events(log: DataFrame) -> DataFrame:
    """What the state needs to know about each fetch attempt; works on a stream and on a table."""
    ok = pages.is_successful(F.col("status"), F.col("body"))
    named = to_whole_number(F.get_json_object(F.get(pages.envelope(F.col("body")), F.lit(0)), "$.pages"))
    return log.select("run_id", "endpoint", "page", F.coalesce(ok, F.lit(False)).alias("ok"), F.when(ok, named).cast("long").alias("pages"), "fetched_at")


def follow_run(key, frames, state):
    """Take in new attempts of one run; report it when its pages are complete or its time is up."""
    known = json.loads(state.get[0]) if state.exists else {"good": {}, "pages": {}, "last": 0}
    if state.hasTimedOut:
        state.update((json.dumps(known),))  # which also ends the timer
        yield pd.DataFrame({"run_id": [key[0]], "upto": [pd.Timestamp(known["last"], unit="us")]})
        return
    for frame in frames:
        known["last"] = max(known["last"], int(frame["fetched_at"].max().value // 1000))
        for endpoint, good in frame[frame["ok"]].groupby("endpoint"):
            known["good"][endpoint] = sorted({*known["good"].get(endpoint, []), *good["page"].tolist()})
            known["pages"][endpoint] = int(max(known["pages"].get(endpoint, 0), good["pages"].fillna(0).max()))
    state.update((json.dumps(known),))
    ends = (pages.COUNTRY_ENDPOINT, pages.INDICATOR_ENDPOINT)
    if all(0 < known["pages"].get(e, 0) <= len(known["good"][e]) for e in ends):
        yield pd.DataFrame({"run_id": [key[0]], "upto": [pd.Timestamp(known["last"], unit="us")]})
    else:
        state.setTimeoutTimestamp(max(known["last"] // 1000 + SILENCE_MS, state.getCurrentWatermarkMs() + 1))


def ended_runs(events: DataFrame) -> DataFrame:
    """(run_id, upto): runs of a stream of attempts that are due, and the time of their last attempt."""
    return events.withWatermark("fetched_at", LATENESS).groupBy("run_id").applyInPandasWithState(
        follow_run, "run_id string, upto timestamp", "known string", "update", GroupStateTimeout.EventTimeTimeout)


def publish_scores(spark: SparkSession, root: str) -> None:
    """Publish risk scores of the newest load under ``root``, unless they are already; an empty table if there is no load."""
    loads = ingest.recorded_loads(spark, f"{root}/landing", INDICATORS_TABLE).where("rows_appended > 0")
    newest = loads.groupBy("load_ts").agg(F.array_sort(F.collect_list(F.concat_ws("-", "run_id", "version"))).alias("runs")).orderBy(F.desc("load_ts")).first()
    version = "/".join(newest["runs"]) if newest else "no loads"
    if version != releases.published_version(spark, root):
        rows = ingest.read_newest_load(spark, f"{root}/landing", INDICATORS_TABLE)
        releases.build_table(spark, root, version, "mart_risk_scores", lambda: models.mart_risk_scores(models.int_country_year_wide(models.stg_indicators(rows))))
        releases.publish(spark, root, version)


def ingest_ended_runs(log: DataFrame, ended: DataFrame, root: str) -> None:
    """Ingest the given runs from the log, up to their last attempt, and publish the scores that follow.

    Runs that have no attempt beyond those of their last ingest are left as they are.
    """
    spark = log.sparkSession
    upto = {r["run_id"]: r["upto"] for r in ended.groupBy("run_id").agg(F.unix_micros(F.max("upto")).alias("upto")).collect()}
    if not upto:
        return
    # The few runs that end in one batch go into the scan as literals.
    until = F.create_map(*[F.lit(x) for pair in upto.items() for x in pair])
    due = log.where(F.col("run_id").isin(list(upto)) & (F.unix_micros("fetched_at") <= until[F.col("run_id")]))
    attempts = due.groupBy("run_id").agg(F.count("*").alias("attempts"))
    fresh = checkpoint(attempts.join(ingested_runs(spark, root), "run_id", "left").where("done is null or done < attempts").select("run_id", "attempts"))
    if fresh.isEmpty():
        return
    ingest.ingest_runs(due.join(F.broadcast(fresh), "run_id", "left_semi"), f"{root}/landing", replace=True)
    fresh.coalesce(1).write.mode("append").parquet(f"{root}/ingested")
    publish_scores(spark, root)


def ingested_runs(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, done): how many attempts of each run its last ingest has seen."""
    return read_stored(spark, f"{root}/ingested", T.StructType.fromDDL(INGESTED)).groupBy("run_id").agg(F.max("attempts").alias("done"))


def follow_feed(events: DataFrame, log: DataFrame, root: str) -> None:
    """Take in everything that a stream of attempts offers now, then stop; the next call goes on from there.

    ``events`` is a stream as ``attempt_events`` gives it; ``log`` reads the fetch log that it comes from.
    """
    query = (ended_runs(events).writeStream.outputMode("update").foreachBatch(lambda ended, _: ingest_ended_runs(log, ended, root))
             .option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start())
    query.awaitTermination()


def close_feed(log: DataFrame, root: str) -> DataFrame:
    """Ingest all runs that have attempts which no ingest has seen; for a feed that has ended. Returns the risk scores."""
    runs = log.groupBy("run_id").agg(F.count("*").alias("attempts"), F.max("fetched_at").alias("upto"))
    behind = runs.join(ingested_runs(log.sparkSession, root), "run_id", "left").where("done is null or done < attempts")
    ingest_ended_runs(log, behind, root)
    publish_scores(log.sparkSession, root)
    return releases.published_table(log.sparkSession, root, "mart_risk_scores")


def replay_feed(log: DataFrame, root: str, slices: int = 3) -> DataFrame:
    """Replay a stored fetch log in the order of time, slice by slice; returns the risk scores at its end.

    Every slice is a session of its own, so runs stay open across stops.
    """
    spark, arrivals = log.sparkSession, f"{root}/arrivals"
    at = F.unix_micros("fetched_at")
    cuts = log.agg(F.percentile_approx(at, [k / slices for k in range(1, slices)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = log.where((F.lit(low is None) | (at > F.lit(low))) & (F.lit(high is None) | (at <= F.lit(high))))
        attempt_events(part).write.mode("overwrite").parquet(f"{arrivals}/slice-{k:04d}")
        stream = spark.readStream.schema(EVENTS).parquet(f"{arrivals}/*")
        follow_feed(stream, log, root)
    return close_feed(log, root)
