"""Remove passages of fifty and more words that an earlier document holds, with an FM-index for each shard.

Equal windows of words share the smallest hash among their eight-word phrases.
Consecutive windows with the same smallest hash form a segment, and segments
are dealt to shards by that hash, so all copies of a window meet in one shard.
Phrases that occur in one document only are left out before any text is moved,
and equal segments are collapsed to the one in the earliest document.

Every shard builds a compressed index of its segments and streams them through
it: backward search gives the interval of equal windows, and the interval the
earliest document that holds one. A phrase with very many different
surroundings would fill a shard by itself. Its windows are compared by a
128-bit hash instead, spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.fm_index import PassageIndex
from indicata.settings import new_output_dir

#: Words that an index covers, and different segments with one phrase up to which they share an index.
INDEX_WORDS = 1_000_000
CROWDED = 20_000
#: Windows of a segment at most.
LONGEST = 256
KNOWN_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, kept for those seen lately."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def cut_segments(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase hash, first window, number of windows) of the segments of one text."""
    gram, phrase = 1, words
    while gram * 2 <= max(1, window // 6):
        phrase = phrase[:-gram] * np.uint64(0x9E3779B97F4A7C15) + (phrase[gram:] ^ (phrase[gram:] >> np.uint64(29)))
        gram *= 2
    phrase = (phrase ^ (phrase >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    span, low, width = window - gram + 1, phrase, 1
    while width * 2 <= span:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[: len(words) - window + 1], low[span - width :])
    new = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    place = np.arange(len(low)) - np.repeat(new, np.diff(new, append=len(low)))
    starts = np.flatnonzero(place % LONGEST == 0)
    return low[starts], starts, np.diff(starts, append=len(low))


def _hash_of(words: np.ndarray) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(words.tobytes()) - 2**63


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _batch(kinds: str, *columns) -> pa.RecordBatch:
    """Record batch of the columns that a schema string names."""
    fields = [f.split() for f in kinds.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


SEGMENTS = "phrase long, content long, id long, hash long, at int, windows int"
TEXTS = "phrase long, content long, id long, last long, words binary"
WINDOWS = "phrase long, content long, id long, last long, shift int, a long, b long"
REPEATS = "phrase long, content long, shift int, windows int, first long"


def _find_segments(window: int):
    def find(batches):
        known = WordHashes()
        for batch in batches:
            parts = []
            for id_, hash_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                if len(words) < window:
                    continue
                words = known.of(words)
                phrase, at, count = cut_segments(words, window)
                content = [_hash_of(words[a:b]) for a, b in zip(at.tolist(), (at + count + window - 1).tolist())]
                parts.append((phrase.view(np.int64), content, np.full(len(at), id_), np.full(len(at), hash_), at, count))
            if parts:
                yield _batch(SEGMENTS, *map(np.concatenate, zip(*parts)))

    return find


def _read_segments(window: int, crowded: bool):
    """Words of the marked segments, or two hashes of each of their windows."""

    def read(batches):
        known = WordHashes()
        for batch in batches:
            rows = []
            for id_, text, marks in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if not marks:
                    continue
                words = known.of(text.as_py().encode().split())
                for m in marks:
                    own = words[m["at"] : m["at"] + m["windows"] + window - 1]
                    if not crowded:
                        rows.append((m["phrase"], m["content"], id_, m["last"], own.tobytes()))
                        continue
                    for k in range(m["windows"]):
                        part = own[k : k + window]
                        rows.append((m["phrase"], m["content"], id_, m["last"], k, _hash_of(part), _hash_of(part[::-1])))
            for i in range(0, len(rows), 5000):
                yield _batch(WINDOWS if crowded else TEXTS, *zip(*rows[i : i + 5000]))

    return read


def _search_shard(window: int):
    """Windows of a shard's segments that an earlier document has; the rows come sorted by phrase."""

    def search(rows: list[tuple]):
        phrase, content, ids, last, texts = zip(*rows)
        texts, ids = [np.frombuffer(t, np.uint64) for t in texts], np.array(ids)
        index = PassageIndex(texts, window)
        groups = index.groups(window)
        earliest = np.minimum.reduceat(ids[index.owner[index.suffixes]], groups)
        first = earliest[np.searchsorted(groups, index.find_windows(texts), side="right") - 1]
        counts = np.array([len(t) - window + 1 for t in texts])
        text, shift = np.repeat(np.arange(len(texts)), counts), np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (text[1:] != text[:-1]))))
        length, starts_text = np.diff(starts, append=len(first)), text[starts]
        late = first[starts] < np.array(last)[starts_text]
        keep, own = starts[late], starts_text[late]
        return _batch(REPEATS, np.array(phrase)[own], np.array(content)[own], shift[keep], length[late], first[keep])

    def shard(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= INDEX_WORDS and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[-1]) // 8
        if rows:
            yield search(rows)

    return shard


def repeated_passages(texts: DataFrame, window: int = 50) -> DataFrame:
    """(id, hash, spans) for the texts (id, hash, text) with words that a window of a smaller id covers; spans are (begin, end)."""
    found = _stored(texts.where("id is not null").select("id", "hash", "text").mapInArrow(_find_segments(window), SEGMENTS), "segments")
    shared = found.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("phrase")
    found = _stored(found.join(shared, "phrase"), "shared-segments")
    distinct = found.groupBy("phrase", "content").agg(F.min(F.struct("id", "hash", "at", "windows")).alias("first"), F.max("id").alias("last"))
    crowds = _stored(distinct.groupBy("phrase").agg(F.count("*").alias("contexts")).where(F.col("contexts") > CROWDED), "crowded-phrases")

    def texts_of(segments: DataFrame, crowded: bool) -> DataFrame:
        mark = F.struct("phrase", "content", "first.at", "first.windows", "last")
        marks = segments.groupBy("first.id", "first.hash").agg(F.collect_list(mark).alias("marks"))
        return texts.join(marks, ["id", "hash"], "left").select("id", "text", "marks").mapInArrow(_read_segments(window, crowded), WINDOWS if crowded else TEXTS)

    shards = texts_of(distinct.join(crowds, "phrase", "left_anti"), False).repartition("phrase").sortWithinPartitions("phrase")
    repeats = shards.mapInArrow(_search_shard(window), REPEATS)
    if not crowds.isEmpty():
        spread = _stored(texts_of(distinct.join(crowds, "phrase", "left_semi"), True), "crowded-windows")
        first = spread.groupBy("a", "b").agg(F.min("id").alias("first"))
        repeats = repeats.union(spread.join(first, ["a", "b"]).where("first < last").selectExpr("phrase", "content", "shift", "1 as windows", "first"))
    spans = found.drop("windows").join(repeats, ["phrase", "content"]).where("id > first")
    span = F.struct((F.col("at") + F.col("shift")).alias("begin"), (F.col("at") + F.col("shift") + F.col("windows") + window - 1).alias("end"))
    return spans.groupBy("id", "hash").agg(F.collect_list(span).alias("spans"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """(id, text, n_words, n_removed) of every row: the words that are left, joined by single spaces.

    A word goes if it lies in a window of ``window`` words that also starts in
    a document with a smaller id. Windows are judged on the input. Words are
    separated by ASCII white space. A null text has no words. Rows without an
    id lose nothing; rows that share an id don't affect each other. Other
    columns of the input are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))

    def cut(batches):
        for batch in batches:
            kept, before, removed = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode().split()
                before.append(len(words))
                if spans:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [s["begin"] for s in spans], 1)
                    np.add.at(edges, [s["end"] for s in spans], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(before[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
                                             ["id", "text", "n_words", "n_removed"])

    return (texts.join(repeated_passages(texts, window), ["id", "hash"], "left").select("id", "text", "spans")
            .mapInArrow(cut, "id long, text string, n_words long, n_removed long"))
