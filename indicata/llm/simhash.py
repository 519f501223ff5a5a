"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Two texts with mostly equal word shingles have fingerprints that differ in few
bits. Sorted by Gray rank, neighbouring fingerprints share long runs of bits.
The index keeps, for every run of consecutive fingerprints, the bits that all
of them share: a node holds the shared bits that its parent does not have yet.
A search adds up the differing bits on its way down and leaves out a whole
group as soon as the sum passes the limit.

The top of the tree describes range partitions (16 bytes for each), and decides
which partitions a fingerprint has to visit; the lower part is built inside
each partition. Equal fingerprints are collapsed first, so groups of copies of
any size cost one entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.components import connected_components, local_roots
from indicata.settings import checkpoint

FAN_OUT = 16
#: Range partitions of the index: at least LEAST_RANGES, and one for every RANGE_ROWS distinct fingerprints.
LEAST_RANGES = 64
RANGE_ROWS = 1_000_000


def fingerprint_text(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of one text: each bit is the majority over the hashes of its word shingles."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(spans), 65536):
        part = spans[i : i + 65536]
        hashes = np.fromiter((digest(line[a:b], 42) for a, b in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column (long, the unsigned value's bits) of a text column; null and wordless texts give 0."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_text(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in Gray order, as a long that sorts like the unsigned rank."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


class MaskedTree:
    """Shared-bit patterns over codes in Gray order; the leaves may be codes or groups of codes."""

    def __init__(self, ones: np.ndarray, union: np.ndarray):
        """ones: bits set in every code of a leaf; union: bits set in any of them."""
        self.levels = []
        ones, union = ones.astype(np.uint64), union.astype(np.uint64)
        while True:
            self.levels.append((ones, ~(ones ^ union)))
            if len(ones) <= FAN_OUT:
                break
            starts = np.arange(0, len(ones), FAN_OUT)
            ones, union = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(union, starts)
        self.levels.reverse()

    def search(self, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the code, leaf) where the leaf's shared bits differ from the code in at most ``distance`` places."""
        leaves = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(codes)), leaves), np.tile(np.arange(leaves), len(codes))
        apart, known = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
        for depth, (ones, mask) in enumerate(self.levels):
            if depth:
                query, apart, known = (np.repeat(x, FAN_OUT) for x in (query, apart, known))
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                real = node < len(ones)
                query, apart, known, node = query[real], apart[real], known[real], node[real]
            apart = apart + np.bitwise_count((codes[query] ^ ones[node]) & mask[node] & ~known)
            near = apart <= distance
            query, node, apart = query[near], node[near], apart[near]
            known = mask[node]
        return query, node


def _in_blocks(codes: np.ndarray, size: int = 8192):
    for i in range(0, len(codes), size):
        yield i, codes[i : i + size]


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that connect all distinct ``code`` values at most ``distance`` bits apart.

    Each task returns one link per code to a neighbour instead of every pair;
    the links have the same connected components as all the pairs.
    """
    import pandas as pd

    parts = max(LEAST_RANGES, -(-codes.count() // RANGE_ROWS))
    ranged = checkpoint(codes.repartitionByRange(parts, gray_rank(F.col("code"))).select("code", F.spark_partition_id().alias("part")))
    tops = ranged.groupBy("part").agg(F.bit_and("code").alias("ones"), F.bit_or("code").alias("union")).toPandas().sort_values("part")
    if tops.empty:
        return ranged.select(F.col("code").alias("src"), F.col("code").alias("dst"))
    ids = tops["part"].to_numpy()
    upper = MaskedTree(*(tops[c].to_numpy().view(np.uint64) for c in ("ones", "union")))

    def visits(batches):
        for batch in batches:
            for i, block in _in_blocks(batch["code"].to_numpy()):
                own = batch["part"].to_numpy()[i : i + len(block)]
                query, leaf = upper.search(block.view(np.uint64), distance)
                ahead = ids[leaf] >= own[query]
                query, part = query[ahead], ids[leaf[ahead]]
                yield pd.DataFrame({"part": part, "guest": part != own[query], "code": block[query]})

    def links(batches):
        own, index = [], None
        for batch in batches:
            guests = batch["guest"].to_numpy()
            own.append(batch["code"].to_numpy()[~guests])
            if not guests.any():
                continue
            index = index or LinkedCodes(np.concatenate(own), distance)
            for _, block in _in_blocks(batch["code"].to_numpy()[guests]):
                query, leaf = index.link(block)
                first = np.diff(query, prepend=-1) > 0
                yield pd.DataFrame({"src": block[query[first]], "dst": index.codes[leaf[first]]})
        if own:
            index = index or LinkedCodes(np.concatenate(own), distance)
            yield pd.DataFrame({"src": index.codes, "dst": index.codes[index.root]})[index.root != np.arange(len(index.codes))]

    spread = ranged.mapInPandas(visits, "part int, guest boolean, code long")
    return (spread.repartitionById(int(ids.max()) + 1, F.col("part")).sortWithinPartitions("guest", gray_rank(F.col("code")))
            .mapInPandas(links, "src long, dst long"))


class LinkedCodes:
    """The codes of one partition, their tree, and for each code the first one that it is linked with."""

    def __init__(self, codes: np.ndarray, distance: int):
        self.codes, self.distance, self.root = codes, distance, np.arange(len(codes))
        self.tree = MaskedTree(codes.view(np.uint64), codes.view(np.uint64))
        for i, block in _in_blocks(codes):
            query, leaf = self.tree.search(block.view(np.uint64), distance)
            self._join(query + i, leaf)

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        all_codes = np.arange(len(self.codes))
        self.root = local_roots(len(self.codes), np.concatenate((all_codes, left)), np.concatenate((self.root, right)))

    def link(self, guests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(guest, code) positions of all near pairs, by guest; codes near the same guest are linked with each other."""
        query, leaf = self.tree.search(guests.view(np.uint64), self.distance)
        if len(query):
            first = np.diff(query, prepend=-1) > 0
            self._join(leaf[first][np.cumsum(first) - 1], leaf)
        return query, leaf


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """(id, code, component) of every row: its fingerprint and the smallest id reachable over near fingerprints.

    Null, empty and wordless texts share fingerprint 0 and are linked like any
    others. Rows that repeat an id are fingerprinted one by one. A null id never
    names a component unless all ids of the component are null. Other columns
    of the input are not read.
    """
    rows = checkpoint(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("code")))
    codes = rows.groupBy("code").agg(F.min("id").alias("first_id"))
    groups = checkpoint(connected_components(near_links(codes.select("code"), distance)).withColumnRenamed("node", "code"))
    linked = codes.join(groups, "code", "left").select("code", "first_id", F.coalesce("component", "code").alias("component"))
    lowest = linked.join(groups.select("component").distinct(), "component", "left_semi").groupBy("component").agg(F.min("first_id").alias("low"))
    named = linked.join(lowest, "component", "left").select("code", F.coalesce("low", "first_id").alias("component"))
    return rows.join(named, "code").select("id", "code", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         distance: int = 2) -> DataFrame:
    """The input rows without those whose component has a smaller id; all columns are kept.

    Rows with a null id are kept, as nothing tells which of them came first;
    rows that share an id go together.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, distance)
    later = found.where("id > component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(later, id_col, "left_anti").select(docs.columns)
