"""Remove passages of three and more lines that an earlier document, or an earlier part of the same one, holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.skew import join_spread
from indicata.settings import checkpoint

SPAN = 3


def _window_hashes(lines: Column) -> Column:
    """One 128-bit hash (two longs) for every three consecutive lines; null where all three are blank."""
    def hashes(i: Column) -> Column:
        span = [F.get(lines, i + k) for k in range(SPAN)]
        return F.when(F.concat(*span) != "", F.struct(F.xxhash64(*span).alias("a"), F.xxhash64(F.lit(1), *span[::-1]).alias("b")))

    return F.when(F.size(lines) >= SPAN, F.transform(F.sequence(F.lit(0), F.size(lines) - SPAN), hashes))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, hash, gone): the positions of the lines that later occurrences of a repeated window cover, for texts that have any.

    ``hash`` is that of the text, as rows with different texts can share an id.
    The first occurrence is the one with the smallest (id, hash, position), and
    stays whole where a later one overlaps it. Lines are compared without white
    space at their ends. Windows are counted on the input, not on what is left.
    """
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda x: F.trim(F.regexp_replace(x, "[\t\r]", " ")))
    windows = (docs.where(F.col(id_col).isNotNull() & F.contains(F.col(text_col), F.lit("\n")))
               .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), lines.alias("lines"))
               .select("id", "hash", F.posexplode(_window_hashes(F.col("lines"))).alias("at", "window")).where("window is not null")
               .select("id", "hash", "at", "window.a", "window.b"))
    first = checkpoint(windows.groupBy("a", "b").agg(F.min(F.struct("id", "hash", "at")).alias("first"), F.count("*").alias("times")).where("times > 1"))
    later = join_spread(windows, first, ["a", "b"], "times", ["id", "at"]).where("struct(id, hash, at) > first")
    same = (F.col("id") == F.col("first.id")) & (F.col("hash") == F.col("first.hash"))
    begin = F.when(same, F.greatest("at", F.col("first.at") + SPAN)).otherwise(F.col("at"))
    covered = later.select("id", "hash", F.explode(F.sequence(begin, F.col("at") + SPAN - 1)).alias("line"))
    return covered.groupBy("id", "hash").agg(F.collect_set("line").alias("gone"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, n_lines, n_removed): every input row as a struct with its text cut, and how many lines it had and lost.

    Texts of fewer than three lines and rows without an id stay as they are. A
    null text stays null and has 0 lines. Rows that share both id and text count
    as one document. Windows of blank lines only are never removed. The input may
    have any further columns.
    """
    gone = repeated_lines(docs, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).join(gone, ["id", "hash"], "left")
    lines = F.split(F.col(f"row.{text_col}"), "\n")
    count = F.coalesce(F.size(lines), F.lit(0))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col(f"row.{text_col}")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return rows.select(F.col("row").withField(text_col, text).alias("row"), F.when(F.col(f"row.{text_col}").isNull(), 0).otherwise(count).alias("n_lines"),
                       F.when(F.col("gone").isNull(), 0).otherwise(count - F.size(left)).alias("n_removed"))
