"""Joins whose work stays even when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this part of all rows is spread over PARTS tasks; there can be no more such keys than that.
SHARE, PARTS = 1000, 64


def join_spread(rows: DataFrame, per_key: DataFrame, keys: list[str], times: str, spread_by: list[str]) -> DataFrame:
    """Inner join with a table that has one row for each key, and in ``times`` how many rows the key has.

    The rows of a frequent key are dealt over many tasks by ``spread_by``, and its
    row in ``per_key`` is copied to each of them. ``per_key`` is read three times,
    so it should be stored. Frequent keys are broadcast: SHARE rows at most.
    """
    limit = (per_key.agg(F.sum(times)).first()[0] or 0) / SHARE
    frequent = F.broadcast(per_key.where(F.col(times) > limit).select(*keys, F.lit(True).alias("_frequent")))
    part = F.when(F.col("_frequent"), F.pmod(F.xxhash64(*spread_by), F.lit(PARTS))).otherwise(0)
    parts = F.when(F.col(times) > limit, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(frequent, keys, "left").withColumn("_part", part.cast("int")).drop("_frequent")
    return dealt.join(per_key.withColumn("_part", F.explode(parts)).drop(times), [*keys, "_part"]).drop("_part")
