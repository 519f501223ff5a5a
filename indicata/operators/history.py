"""All loads of an append-only table as validity ranges.

A load repeats most rows of the one before. Stored is therefore only what each
load changed against its predecessor in time: the contents whose number of copies
differs, with the new number. From these changes follow the ranges over which a
content stayed as it was, and every past load.

Changes lie in one folder for each load and update, and a small log names the
folders that count. A load that arrives late is compared with its neighbours: it
gets changes of its own, and those of the load after it are written anew.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.sources.tables import read_stored

LOG_SCHEMA = T.StructType([T.StructField("load", T.LongType()), T.StructField("version", T.LongType())])


class LoadHistory:
    """Validity ranges of an append-only table, kept under ``root``.

    ``content`` is the table's schema without the columns that differ between
    loads. Contents are equal if all values are; NULL equals NULL and NaN equals
    NaN. ``ts`` is the column that tells the loads apart.
    """

    def __init__(self, spark: SparkSession, root: str, content: T.StructType, ts: str = "load_ts"):
        self.spark, self.root, self.content, self.ts = spark, root.rstrip("/"), content, ts

    def loads(self) -> dict[int, int]:
        """Version of the changes of every stored load, by load time in microseconds."""
        log = read_stored(self.spark, f"{self.root}/updates", LOG_SCHEMA)
        return {r["load"]: r["version"] for r in log.groupBy("load").agg(F.max("version").alias("version")).collect()}

    def _valid_changes(self, loads: dict[int, int]) -> DataFrame:
        schema = T.StructType([*self.content.fields, T.StructField("copies", T.LongType()), T.StructField("until", T.LongType()), *LOG_SCHEMA.fields])
        valid = self.spark.createDataFrame(list(loads.items()), LOG_SCHEMA)
        return read_stored(self.spark, f"{self.root}/changes", schema).join(F.broadcast(valid), ["load", "version"], "left_semi").drop("version")

    def changes(self) -> DataFrame:
        """(content, copies, load): contents whose number of copies a load changed, with the new number."""
        return self._valid_changes(self.loads()).drop("until")

    def ranges(self) -> DataFrame:
        """(content, copies, valid_from, valid_to): the longest ranges of loads that hold a content equally often.

        ``valid_to`` is the first load that no longer does; NULL if there is none.
        """
        loads = self.loads()
        found = self._valid_changes(loads)
        if len(set(loads.values())) > 1:  # a later update may have changed a content in between
            found = found.withColumn("until", F.lead("load").over(self._in_time()))
        found = found.where("copies > 0")
        return found.select(*self.content.names, "copies", F.timestamp_micros("load").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"))

    def _in_time(self) -> WindowSpec:
        return Window.partitionBy(*self.content.names).orderBy("load")

    def _contents(self, loads: list[int]) -> DataFrame:
        """(content, copies, load) of stored loads, from the ranges alone."""
        lasting = lambda load: (load >= F.unix_micros("valid_from")) & (F.col("valid_to").isNull() | (load < F.unix_micros("valid_to")))
        wanted = F.filter(F.array(*map(F.lit, loads)).cast("array<bigint>"), lasting)
        return self.ranges().select(*self.content.names, "copies", F.explode(wanted).alias("load"))

    def restore(self, load: int) -> DataFrame:
        """The rows of a past load (its time in microseconds), without the columns that differ between loads."""
        copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
        return self._contents([load]).select(*self.content.names, copies.alias("copy")).drop("copy")

    def add(self, rows: DataFrame) -> list[int]:
        """Take in the loads of ``rows`` that aren't stored yet, in any order of time; returns their times.

        Every load has to be complete. Only loads that are new, and those right
        after them, are compared. Rows are dealt by content once, which serves the
        counts, the comparisons, and the next change of each content (``until``, as
        far as this update knows it).
        """
        known = self.loads()
        offered = [r[0] for r in rows.select(F.unix_micros(self.ts).alias("load")).where("load is not null").distinct().collect()]
        new = sorted(set(offered) - set(known))
        if not new:
            return new
        order = sorted({*known, *new})
        after = dict(zip(order, order[1:]))
        changed = {*new, *(after[load] for load in new if load in after)}
        beside = [load for load in known if load in changed or after.get(load) in changed]

        load = F.unix_micros(self.ts)
        held = rows.where(load.isin(new)).select(*self.content.names, load.alias("load"), F.lit(1).cast("long").alias("copies"))
        held = held.union(self._contents(beside).select(held.columns)) if beside else held
        held = held.repartition(*self.content.names).groupBy(*self.content.names, "load").agg(F.sum("copies").alias("copies"))
        # Each load's contents count for itself, and against the load that follows.
        next_load = F.create_map(*[F.lit(x) for pair in after.items() for x in pair])[F.col("load")] if after else F.lit(None)
        sides = F.array(F.struct(F.col("load").alias("load"), F.col("copies").alias("now"), F.lit(0).cast("long").alias("before")),
                        F.struct(next_load.cast("long").alias("load"), F.lit(0).cast("long").alias("now"), F.col("copies").alias("before")))
        compared = held.select(*self.content.names, F.explode(sides).alias("side")).select(*self.content.names, "side.*").where(F.col("load").isin(list(changed)))
        compared = compared.groupBy(*self.content.names, "load").agg(F.sum("now").alias("copies"), F.sum("before").alias("before"))
        version = time.time_ns()
        changes = compared.where("copies != before").drop("before").withColumn("until", F.lead("load").over(self._in_time()))
        (changes.withColumn("version", F.lit(version))
         .write.mode("append").partitionBy("load", "version").parquet(f"{self.root}/changes"))
        self.spark.createDataFrame([(x, version) for x in changed], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/updates")
        return new
