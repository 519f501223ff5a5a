"""Turn texts into fill-in-the-middle examples.

A text is cut at two random places. The model sees what comes before and after,
and learns the middle. Places are counted in units (characters, words or lines),
and the cuts are needed in characters. A Fenwick tree over blocks of the text
holds the numbers of both: going down the tree finds the block of a cut, and only
that block is searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a block.
BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes of a UTF-8 text begin a unit; a word keeps the white space that follows it, a line its line feed."""
    if unit == "char":
        return (data & 0xC0) != 0x80
    blank = data == 10 if unit == "line" else (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.ones(len(data), bool)
    starts[1:] = blank[:-1] if unit == "line" else blank[:-1] & ~blank[1:]
    return starts


class UnitTree:
    """Fenwick tree over the blocks of one text with their numbers of (units, characters)."""

    def __init__(self, data: np.ndarray, unit: str):
        self.starts, self.chars = unit_starts(data, unit), unit_starts(data, "char")
        at = np.arange(0, len(data), BLOCK)
        self.tree = np.zeros((len(at) + 1, 2), np.int64)
        if len(at):
            self.tree[1:, 0] = np.add.reduceat(self.starts, at, dtype=np.int64)
            self.tree[1:, 1] = np.add.reduceat(self.chars, at, dtype=np.int64)
        width = 1
        while 2 * width < len(self.tree):
            above = self.tree[2 * width :: 2 * width]
            above += self.tree[width :: 2 * width][: len(above)]
            width *= 2
        self.width = width
        self.units = int(np.count_nonzero(self.starts))

    def chars_before(self, units: int) -> int:
        """Number of characters in the first ``units`` units."""
        block, chars, width = 0, 0, self.width
        while width:
            if block + width < len(self.tree) and self.tree[block + width, 0] <= units:
                block += width
                units -= int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
            width //= 2
        if block == len(self.tree) - 1:
            return chars
        here = slice(block * BLOCK, (block + 1) * BLOCK)
        cut = np.flatnonzero(self.starts[here])[units]
        return chars + int(np.count_nonzero(self.chars[here][:cut]))


def _cuts(text: Column, one: Column, two: Column, unit: str) -> Column:
    @F.arrow_udf("struct<n_units: long, prefix_chars: long, middle_chars: long>")
    def cut(texts: pa.Array, ones: pa.Array, twos: pa.Array) -> pa.Array:
        found = np.zeros((3, len(texts)), np.int64)
        for i, (value, a, b) in enumerate(zip(texts.cast(pa.binary()), ones.to_pylist(), twos.to_pylist())):
            tree = UnitTree(np.frombuffer(value.as_buffer(), np.uint8), unit)
            low, high = sorted((a % (tree.units + 1), b % (tree.units + 1)))
            before = tree.chars_before(low)
            found[:, i] = tree.units, before, tree.chars_before(high) - before
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["n_units", "prefix_chars", "middle_chars"])

    return cut(text, one, two)


def fill_in_middle(docs: DataFrame, unit: str = "char", plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, form, n_units, prefix_chars, middle_chars): every input row as a struct with its text rearranged.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``. Texts stay plain, with null lengths, if they are empty,
    hold a marker themselves, or fall into the share that is to stay as it is.
    The form and the cuts depend on the seed and the row's id alone, so rows that
    share an id share them too, as do rows without one. A null text counts as
    empty. The input may have any further columns.
    """
    if unit not in ("char", "word", "line"):
        raise ValueError(f"unknown unit: {unit}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.conv(F.substr(digest, k * 8 + 1, F.lit(8)), 16, 10).cast("long"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), draws.alias("draws"))
    rows = rows.select("row", "text", "draws", _cuts(F.col("text"), F.get("draws", F.lit(0)), F.get("draws", F.lit(1)), unit).alias("cut"))
    text, before, middle = F.col("text"), F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (F.get("draws", F.lit(2)) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.get("draws", F.lit(3)) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("row", "text", "cut", form.alias("form"))
    parts = {PREFIX: F.substr(text, F.lit(1), before), SUFFIX: F.substr(text, before + middle + 1), MIDDLE: F.substr(text, before + 1, middle)}

    def arranged(*order: str) -> Column:
        return F.concat(*[c for mark in order for c in (F.lit(mark), parts[mark])])

    changed = F.when(F.col("form") == "plain", text).when(F.col("form") == "psm", arranged(PREFIX, SUFFIX, MIDDLE)).otherwise(arranged(SUFFIX, PREFIX, MIDDLE))
    cut = F.col("form") != "plain"
    return rows.select(F.col("row").withField(text_col, changed).alias("row"), "form", "cut.n_units",
                       F.when(cut, before).alias("prefix_chars"), F.when(cut, middle).alias("middle_chars"))


def restore_text(text: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an example of the given form."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)))
    first, second, last = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "plain", text).when(form == "psm", F.concat(first, last, second)).otherwise(F.concat(second, last, first))
