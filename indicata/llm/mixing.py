"""Mix sources by temperature, under a limit on repetition or to a target entropy.

The share of each source's tokens is raised to an exponent between 0 (all
sources equal) and 1 (shares as they are). The exponent is found by bisection:
the smallest one that repeats no source more often than allowed, or the largest
one that reaches the target entropy. Each source then gets its budget of tokens
as epochs over blocks of its documents. Every epoch has its own permutation of
the blocks, and the last one ends where the budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.settings import checkpoint

#: Blocks of a source; a source's budget is met within one block.
BLOCKS = 256
#: Rows of a plan (sources, blocks and epochs) that are broadcast.
SMALL_PLAN = 200_000
#: Exponents that one pass over the shares tries, and passes: the exponent is exact to STEPS ** -PASSES.
STEPS, PASSES = 32, 4


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _mixture(shares: DataFrame, exponents: list[float]) -> list[dict]:
    """For each exponent: the normaliser of the weights, their entropy, and how often the rarest source repeats."""
    tried = shares.where("share > 0").withColumn("exponent", F.explode(F.array(*map(F.lit, exponents))))
    power, log = F.pow("share", "exponent"), F.log("share")
    sums = tried.groupBy("exponent").agg(F.sum(power).alias("total"), F.sum(power * log).alias("logs"), F.min("share").alias("least"), F.max("share").alias("most"))
    found = sums.select("exponent", "total", "most", (F.log("total") - F.col("exponent") * F.col("logs") / F.col("total")).alias("entropy"),
                        F.pow(F.col("least") / F.col("most"), F.col("exponent") - 1).alias("repeats"))
    return [row.asDict() for row in found.orderBy("exponent").collect()]


def choose_exponent(shares: DataFrame, repeat_limit: float | None = None, target_entropy: float | None = None) -> float:
    """Exponent in [0, 1] for sources with the given ``share`` of all tokens, by bisection.

    With ``repeat_limit`` the smallest exponent at which no source is read more
    often than that while the largest source is read once; with
    ``target_entropy`` (in nats) the largest exponent that reaches it, or 0 if
    none does.
    """
    if (repeat_limit is None) == (target_entropy is None):
        raise ValueError("give either a repetition limit or a target entropy")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = _mixture(shares, [low + (high - low) * k / STEPS for k in range(STEPS + 1)])
        if not tried:
            return 1.0
        if repeat_limit is not None:
            above = [x["repeats"] > repeat_limit * (1 + 1e-9) for x in tried]
        else:
            above = [x["entropy"] >= target_entropy - 1e-9 for x in tried]
        last = max((k for k, over in enumerate(above) if over), default=-1)
        if last < 0 or last == len(tried) - 1:
            return tried[max(last, 0)]["exponent"]
        low, high = tried[last]["exponent"], tried[last + 1]["exponent"]
    return high if repeat_limit is not None else low


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                repeat_limit: float | None = None, target_entropy: float | None = None, budget: int | None = None,
                seed: int = 0) -> DataFrame:
    """(row, tokens, epoch, place): every input row, as a struct, once for each epoch that reads it.

    Sorted by (epoch, place), the rows of all sources come evenly mixed. Without
    a ``budget`` of tokens there are as many as read the largest source once,
    so every row occurs at least once; a smaller budget leaves out blocks of
    the largest sources. Tokens are counted as words. Null is a source of its
    own. Rows without any word have no weight: they belong to their source's
    blocks, and a source that has only such rows is read once. The input may
    have any further columns.
    """
    own = [F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"), F.col(source_col).isNull().alias("unnamed")]
    tokens = word_count(F.col(text_col)).alias("tokens")
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.length(text_col)), F.lit(BLOCKS)).cast("int").alias("block")
    blocks = checkpoint(docs.select(*own, tokens, block).groupBy("name", "unnamed", "block").agg(F.sum("tokens").alias("size")))
    total = blocks.agg(F.sum("size")).first()[0] or 0
    sources = blocks.groupBy("name", "unnamed").agg(F.sum("size").alias("all")).withColumn("share", F.col("all") / F.lit(max(total, 1)))
    exponent = choose_exponent(sources, repeat_limit, target_entropy)
    mixture = (_mixture(sources, [exponent]) or [{"total": 1.0, "most": 1.0}])[0]
    whole = budget / max(total, 1) if budget is not None else mixture["total"] * math.pow(mixture["most"], 1 - exponent)
    repeats = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent - 1)) * whole / mixture["total"]).otherwise(1.0)
    # Rounding must not add an epoch of no tokens.
    epochs = sources.select("name", "unnamed", "all", F.round(repeats, 9).alias("repeats")).where("repeats > 0")
    read = blocks.join(epochs, ["name", "unnamed"]).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil("repeats").cast("int"))))
    turn = Window.partitionBy("name", "unnamed", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "name", "block"), "block")
    read = read.withColumn("before", F.sum("size").over(turn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    read = read.withColumn("place", (F.row_number().over(turn) - 1) / F.lit(BLOCKS))
    left = (F.col("repeats") - F.col("epoch") + 1) * F.col("all")
    read = read.where((F.col("epoch") <= F.col("repeats")) | (F.col("before") + F.col("size") / 2 < left))
    read = checkpoint(read.select("name", "unnamed", "block", "epoch", "place"))
    # Where the plan is small, texts stay where they are; with very many sources none of them is large, so they can be shuffled.
    read = F.broadcast(read) if read.count() <= SMALL_PLAN else read
    rows = docs.select(F.struct("*").alias("row"), *own, tokens, block)
    return rows.join(read, ["name", "unnamed", "block"]).select("row", "tokens", "epoch", "place")


def in_order(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of a mixture as they are to be read: by epoch and place, over all partitions; without the mixture's own columns."""
    order = ["epoch", "place", F.xxhash64(f"row.{id_col}")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
