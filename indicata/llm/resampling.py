"""Draw documents that resemble a target collection, by importance resampling over hashed n-grams.

Every run of one to three words is a feature, and falls into a bucket by its
CRC-32. A bucket's gain says how much more often the target uses it than the
documents do. A document's gains, summed, are the logarithm of its importance
weight. Random noise of the right kind is added, so that the highest scores are
a draw without replacement in proportion to the weights.

The checksums of all features of many texts are taken at once. CRC-32 is linear:
a byte adds the same bits whatever stands beside it, and they depend only on the
byte and its distance from the end. So a feature's checksum is the XOR of table
entries, and of a constant for its length.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.lines import text_bytes
from indicata.settings import checkpoint

#: Words of the longest feature.
RUN = 3
#: Longest span whose bytes are looked up by their distance from the end; longer ones are taken in blocks of this size.
SPAN = 64
#: Bytes of features that are looked up together.
STRETCH = 1 << 17
POLYNOMIAL = 0xEDB88320


@cache
def zero_steps() -> np.ndarray:
    """(k, j, value): what byte j of a checksum register becomes after 2 ** k zero bytes."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, value >> 1 ^ np.uint32(POLYNOMIAL), value >> 1)
    byte = np.arange(256, dtype=np.uint32)
    steps = [np.stack([value, byte, byte << 8, byte << 16])]
    for _ in range(39):
        steps.append(_step(steps[-1], steps[-1]))
    return np.stack(steps)


def _step(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    return table[0][register & 255] ^ table[1][register >> 8 & 255] ^ table[2][register >> 16 & 255] ^ table[3][register >> 24]


def after_zeros(register: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Checksum registers after the given numbers of zero bytes."""
    for k in range(int(count.max(initial=0)).bit_length()):
        register = np.where(count >> k & 1, _step(zero_steps()[k], register), register)
    return register


@cache
def positions() -> tuple[np.ndarray, np.ndarray]:
    """(what each byte adds at each distance from the end, as one flat table; what each length up to SPAN adds)."""
    distance = np.repeat(np.arange(SPAN), 256)
    added = after_zeros(np.tile(zero_steps()[0][0], SPAN), distance)
    return added, length_constant(np.arange(SPAN + 1))


def length_constant(length: np.ndarray) -> np.ndarray:
    """Checksum of as many zero bytes."""
    return ~after_zeros(np.full(len(length), 0xFFFFFFFF, np.uint32), length)


def _short_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR of what the bytes of each span add; spans of 1 to SPAN bytes."""
    table, ends = positions()[0], np.cumsum(sizes)
    found = np.empty(len(starts), np.uint32)
    low = 0
    while low < len(starts):
        before = ends[low] - sizes[low]
        high = max(int(np.searchsorted(ends, before + STRETCH, "right")), low + 1)
        size, first = sizes[low:high], (ends[low:high] - sizes[low:high] - before).astype(np.int32)
        place = np.arange(ends[high - 1] - before, dtype=np.int32)
        byte = data[np.repeat(starts[low:high] - first, size) + place]
        distance = np.repeat(first + size.astype(np.int32) - 1, size) - place
        found[low:high] = np.bitwise_xor.reduceat(table[distance << 8 | byte], first)
        low = high
    return found


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for every span; none of them may be empty."""
    sizes = ends - starts
    found = np.empty(len(starts), np.uint32)
    short = sizes <= SPAN
    found[short] = _short_spans(data, starts[short], sizes[short]) ^ positions()[1][sizes[short]]
    if not short.all():
        # Blocks are counted from the end of a span, so only its first one can be shorter.
        start, end, size = starts[~short], ends[~short], sizes[~short]
        blocks = -(-size // SPAN)
        first = np.cumsum(blocks) - blocks
        behind = SPAN * (np.repeat(first + blocks - 1, blocks) - np.arange(blocks.sum()))
        high = np.repeat(end, blocks) - behind
        low = np.maximum(high - SPAN, np.repeat(start, blocks))
        folded = after_zeros(_short_spans(data, low, high - low), behind)
        found[~short] = np.bitwise_xor.reduceat(folded, first) ^ length_constant(size)
    return found


#: Letters in lower case, digits and all bytes of other characters as they are, everything else as a space.
FOLDED = np.full(256, 32, np.uint8)
for _from, _to in (("0", "9"), ("a", "z")):
    FOLDED[ord(_from) : ord(_to) + 1] = np.arange(ord(_from), ord(_to) + 1)
FOLDED[ord("A") : ord("Z") + 1] = FOLDED[ord("a") : ord("z") + 1]
FOLDED[128:] = np.arange(128, 256)


def text_features(texts: pa.Array, buckets: int):
    """Yield (text, bucket) of all features of one word, then of two, and so on; nothing if no text has a word."""
    data, text_ends = text_bytes(texts)
    data = FOLDED[data]
    inside = data != 32
    # One space stays behind each word, so that a run of words is one span.
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    ends_at = np.flatnonzero(kept & ~inside)
    words = np.diff(np.searchsorted(ends_at, text_ends), prepend=0)
    data = data[kept]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    text = np.repeat(np.arange(len(words)), words)
    for more in range(min(RUN, len(ends))):
        whole = text[: len(text) - more] == text[more:]
        sums = span_checksums(data, starts[: len(starts) - more][whole], ends[more:][whole])
        yield text[: len(text) - more][whole], (sums % np.uint32(buckets)).astype(np.int64)


def _parts(texts: pa.Array, size: int = 1 << 22):
    """Slices of at most about ``size`` bytes, or of a single text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(texts):
        high = max(int(np.searchsorted(ends, (ends[low - 1] if low else 0) + size, "right")), low + 1)
        yield texts.slice(low, high - low)
        low = high


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _parts(batch.column(0)):
                for _, bucket in text_features(part, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "times"])

    found = np.zeros(buckets, np.int64)
    for row in texts.select(text_col).mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times")).collect():
        found[row[0]] = row[1]
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target; every bucket counts one more."""
    ratio = (target + 1.0) * (source.sum() + float(len(source))) / ((source + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def target_scores(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, n_words, n_features, weight, score, rank): one row for each document.

    ``rank`` counts the drawn documents from 1: the given percentage, rounded
    down, of those with at least ``min_words`` words. They have the highest
    scores; of equal ones the smaller id comes first. A null text has no words.
    Rows without an id have no score and are never drawn. Repeated rows count
    and are ranked one by one. Without any target text the weights only say how
    rare a document's words are. Both inputs may have any further columns.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = [[np.zeros(0, np.int64)] for _ in range(3)]
        for part in _parts(texts):
            times, weight = [np.zeros(len(part), np.int64)], np.zeros(len(part))
            for text, bucket in text_features(part, buckets):
                times.append(np.bincount(text, minlength=len(part)))
                weight += np.bincount(text, gains[bucket], len(part))
            for column, values in zip(columns, (sum(times[:2]), sum(times), weight.astype(np.int64))):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["n_words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), weigh(F.col(text_col)).alias("found"), noise.alias("noise"))
    scored = checkpoint(scored.select("id", "text_hash", "found.*", (F.col("found.weight") + F.col("noise")).alias("score")))

    # The order runs through all tasks: each one numbers its own slice, and adds the sizes of those before it.
    fit = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("id")]
    sliced = checkpoint(scored.withColumn("fit", fit).repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")))
    sizes = sliced.groupBy("slice").agg(F.count("*").alias("size"), F.count_if("fit").alias("fits"))
    before = sizes.select("slice", (F.sum("size").over(Window.orderBy("slice")) - F.col("size")).alias("before"),
                          F.floor(F.sum("fits").over(Window.partitionBy()) * percent / 100).alias("wanted"))
    place = F.col("before") + F.col("at") + 1
    # One row for each partition.
    return sliced.join(F.broadcast(before), "slice").select("id", "text_hash", "n_words", "n_features", "weight", "score",
                                                            F.when(place <= F.col("wanted"), place).alias("rank"))


def resample_to_target(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The drawn documents, with all their columns; options as for ``target_scores``.

    Repeated rows (same id and text) come all together as soon as one is drawn.
    """
    drawn = target_scores(docs, target, id_col=id_col, text_col=text_col, **options).where("rank is not null").alias("drawn")
    return docs.alias("docs").join(drawn, (F.col(f"docs.{id_col}") == F.col("drawn.id")) & (F.xxhash64(f"docs.{text_col}") == F.col("drawn.text_hash")), "left_semi")
