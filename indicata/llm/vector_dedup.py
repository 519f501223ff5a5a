"""Near-duplicate vectors by sorted passes over random projections.

Each pass hashes a vector to the signs of its projections on random directions,
seen from the mean of its label, and sorts all vectors of a label by the
concatenated signs. Near-duplicates agree in most signs, so they often stand
close together: every vector is compared with a bounded number of those after
it. Pairs that are near enough are linked, and the links of all passes are
united into components. Rounds of passes with new directions follow until one
unites nothing more and enough trial vectors were found.

A label with few near-duplicates says little about those that are still missing.
So every label larger than a window gets trial vectors: each is made from one of
its vectors, as far from it as a link allows. A trial is found once it meets the
component of its original. Labels that find too few go on alone. Trials never
link anything themselves.

An original may have many copies that are not near each other, more than any
window holds. So from the second round on, vectors with many links are hubs, and
every vector is also compared with the closest hubs before and after its window.

A large component has more links than the bounded windows see. All links of a
vector lie in its component, so they are counted there exactly, block against
block, without listing pairs. Equal vectors are collapsed before everything.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.components import connected_components, local_roots
from indicata.llm.vectors import is_finite, matrix
from indicata.settings import checkpoint

#: Passes of a round, signs of a key, and vectors that each vector is compared with at least.
PASSES, BITS, NEIGHBOURS = 12, 62, 512
#: Links that make a hub, members of a component for each of its hubs, and hubs on either side of a window.
HUB_LINKS, HUB_MEMBERS, HUBS = 32, 256, 256
#: Trial vectors of a label, and the share of them that must be found.
TRIALS, RECALL = 100, 0.9
#: Vectors of a component that are compared with each other in one piece.
BLOCK = 1024


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large and very small values in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_size(work, *columns: pa.Array) -> list:
    """Rows of ``work`` for unit vectors (and further vectors of the same lengths), which may differ in length from row to row."""
    sizes, out = np.diff(columns[0].offsets.to_numpy()), [None] * len(columns[0])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        first, *others = (matrix(c.take(pa.array(at))) for c in columns)
        for k, row in zip(at, work(_unit(first), *others)):
            out[k] = row
    return out


def sign_keys(x: np.ndarray, passes: int, seed: list[int]) -> np.ndarray:
    """(vector, pass) keys that sort like the signs of the projections, first direction first."""
    directions = np.random.default_rng([*seed, x.shape[1]]).standard_normal((x.shape[1], passes * BITS))
    signs = (x @ directions > 0).reshape(len(x), passes, BITS)
    return signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def _keys(passes: int, seed: list[int]):
    """Keys of vectors for one round, as a function of the vector and the mean of its label."""

    @F.arrow_udf("array<long>")
    def keys(x: pa.Array, mean: pa.Array) -> pa.Array:
        return pa.array(_by_size(lambda unit, centre: sign_keys(unit - centre, passes, seed), x, mean), pa.list_(pa.int64()))

    return keys


def _trials(cosine: float, seed: int):
    """A vector for each given one that is just near enough to it, in a random direction."""

    @F.arrow_udf("array<double>")
    def trial(x: pa.Array) -> pa.Array:
        near = min(cosine + 1e-9, 1.0)  # on the near side of rounding errors

        def move(unit):
            away = np.random.default_rng([seed, unit.shape[1]]).standard_normal(unit.shape)
            away -= (away * unit).sum(axis=1, keepdims=True) * unit
            return near * unit + (1 - near**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)

        return pa.array(_by_size(move, x), pa.list_(pa.float64()))

    return trial


def _windows(cosine: float, neighbours: int):
    """Links between close vectors of one sorted range, reduced to one per vector, and how many each vector had.

    Rows marked ``trial`` say which vectors a trial (``src``, named after its original) met.
    """

    def link(batches):
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        table = table.combine_chunks()
        node, turn = table["node"].to_numpy(), table["turn"].to_numpy()
        label, size, trial = table["label"].to_numpy(), table["size"].to_numpy(), table["trial"].to_numpy()
        hub = (table["hub"].to_numpy() == 1) & ~trial
        starts = np.flatnonzero(np.concatenate(([True], (turn[1:] != turn[:-1]) | (label[1:] != label[:-1]) | (size[1:] != size[:-1]))))
        left, right = [], []
        for a, b in zip(starts, np.append(starts[1:], len(node))):
            unit = _unit(matrix(table["vector"].slice(a, b - a).combine_chunks()))
            hubs = np.flatnonzero(hub[a:b])
            for i in range(0, b - a, 512):
                end = min(i + 512 + neighbours, b - a)
                before, after = np.searchsorted(hubs, (i, end))
                others = np.concatenate((np.arange(i, end), hubs[max(before - HUBS, 0) : before], hubs[after : after + HUBS]))
                p, q = np.nonzero(unit[i : i + 512] @ unit[others].T >= cosine)
                p, q = p + i, others[q]
                once = (q > p) | (q < i)
                left.append(p[once] + a)
                right.append(q[once] + a)
        names, code = np.unique(node, return_inverse=True)
        left, right = np.concatenate(left), np.concatenate(right)
        tried, met = np.where(trial[left], left, right), np.where(trial[left], right, left)
        real, mixed = ~trial[tried], trial[tried] & ~trial[met]
        tried, met, left, right = code[tried[mixed]], code[met[mixed]], code[left[real]], code[right[real]]
        root, seen = local_roots(len(names), left, right), np.bincount(left, minlength=len(names)) + np.bincount(right, minlength=len(names))
        near = seen > 0
        tried, met = np.unique(np.stack([tried, root[met]]), axis=1)
        for src, dst, count, made in ((near, root[near], seen[near], False), (tried, met, np.zeros(len(tried), int), True)):
            yield pa.RecordBatch.from_arrays([pa.array(names[src]), pa.array(names[dst]), pa.array(count), pa.array(np.full(len(dst), made))], ["src", "dst", "seen", "trial"])

    return link


def _count_links(cosine: float):
    """Links of every vector in each pair of blocks; rows come sorted by (component, left, right)."""

    def tally(rows: pa.Table):
        node, block, copies = (rows[c].to_numpy() for c in ("node", "block", "copies"))
        left, right = rows["left"][0].as_py(), rows["right"][0].as_py()
        unit = _unit(matrix(rows["vector"].combine_chunks()))
        near = unit @ unit.T >= cosine
        np.fill_diagonal(near, False)
        if left != right:
            near &= block[:, None] != block
        return node, near @ copies

    def count(batches):
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held is None or not held.num_rows:
                continue
            keys = np.column_stack([held[c].to_numpy() for c in ("component", "left", "right")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            cuts = [0, *cuts.tolist(), *([held.num_rows] if batch is None else [])]
            found = [tally(held.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
            if found:
                nodes, links = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links.astype(np.int64))], ["node", "links"])
            held = held.slice(cuts[-1])

    return count


def _lagging(trials: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """(label, size) of the labels that found too few of their trials."""
    met = links.where("trial").select("src", "dst").distinct()
    for end in ("src", "dst"):
        met = met.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component")), end, "left")
    met = met.where(F.coalesce("src_component", "src") == F.coalesce("dst_component", "dst")).select(F.col("src").alias("node"), F.lit(1).alias("found")).distinct()
    found = trials.select("node", "label", "size").join(met, "node", "left").groupBy("label", "size").agg((F.count("found") / F.count("*")).alias("share"))
    return found.where(F.col("share") < RECALL).select("label", "size")


def _find_groups(nodes: DataFrame, cosine: float, passes: int, neighbours: int, seed: int) -> DataFrame:
    """(node, component) of every vector that is linked with another one."""

    @F.arrow_udf("array<double>")
    def unit(x: pa.Array) -> pa.Array:
        return pa.array(_by_size(lambda u: u, x), pa.list_(pa.float64()))

    means = nodes.select("label", "size", F.posexplode(unit("vector")).alias("at", "x")).groupBy("label", "size", "at").agg(F.avg("x").alias("x"), F.count("*").alias("rows"))
    means = means.groupBy("label", "size").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "x"))), lambda m: m["x"]).alias("mean"), F.max("rows").alias("rows"))
    placed = checkpoint(nodes.join(means, ["label", "size"]))
    chosen = placed.where((F.col("rows") > neighbours) & (F.col("size") > 1) & (F.pmod(F.xxhash64("node", F.lit(seed)), "rows") < TRIALS))
    trials = checkpoint(chosen.withColumn("vector", _trials(cosine, seed)("vector")))
    placed = placed.withColumn("trial", F.lit(False)).union(trials.withColumn("trial", F.lit(True)))
    order = ["turn", "label", "size", "sign", "node"]
    hubs = nodes.select("node").limit(0)
    links, united, turn = None, 0, 0
    while True:
        marked = placed.join(hubs.withColumn("hub", F.lit(1)), "node", "left").fillna(0, "hub")
        turns = marked.select("node", "label", "size", "hub", "trial", "vector", F.posexplode(_keys(passes, [seed, turn])("vector", "mean")).alias("turn", "sign"))
        found = turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_windows(cosine, neighbours), "src long, dst long, seen long, trial boolean")
        links = checkpoint(found if links is None else links.union(found))
        groups = checkpoint(connected_components(links.where("not trial").select("src", "dst")))
        sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
        before, united = united, sizes.agg(F.coalesce(F.sum(F.col("members") - 1), F.lit(0))).first()[0]
        if united == before:
            lagging = checkpoint(_lagging(trials, links, groups))
            if lagging.isEmpty():
                return groups
            placed = placed.join(lagging, ["label", "size"], "left_semi")
        turn += 1
        # The best linked vector of each random part of a component, so that a component of several originals has them all in time.
        linked = links.where("not trial").groupBy("src").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= HUB_LINKS)
        part = F.pmod(F.xxhash64("node", F.lit(turn)), F.ceil(F.col("members") / HUB_MEMBERS))
        hubs = checkpoint(linked.withColumnRenamed("src", "node").join(groups.join(sizes, "component"), "node")
                          .groupBy("component", part.alias("part")).agg(F.max_by("node", F.struct("seen", "node")).alias("node")).select("node"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
                           passes: int = PASSES, neighbours: int = NEIGHBOURS, seed: int = 0) -> DataFrame:
    """(id, n_links, component) of every row: how many rows of its label are near, and the smallest id reachable over links.

    Two rows are linked if their labels are equal and their cosine, in double
    precision, is at least ``cosine``. Rows without a label or an id, and
    vectors that are null, empty, zero or have a null, NaN or infinite
    component, are linked with nothing; so are vectors of different lengths.
    Rows that share an id are told apart by their vectors, and share links to
    others. Other columns of the input are not read. The search goes on until
    every label finds at least ``RECALL`` of its trial vectors.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = is_finite(vector) & F.exists(vector, lambda x: x != 0) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, F.struct(F.xxhash64(label_col, vector), F.xxhash64(F.lit(1), vector, label_col))).alias("key"),
                          F.xxhash64(label_col).alias("label"), vector.alias("vector"))
    nodes = checkpoint(rows.where("key is not null").groupBy("key").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))

    groups = _find_groups(nodes.select("node", "label", F.size("vector").alias("size"), "vector"), cosine, passes, neighbours, seed)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = nodes.join(groups.join(sizes, "component"), "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "node", "copies", "vector")
    counted = pairs.repartition("component", "left", "right").sortWithinPartitions("component", "left", "right").mapInArrow(_count_links(cosine), "node long, links long")
    counted = counted.groupBy("node").agg(F.sum("links").alias("links"))

    named = nodes.select("key", "node", "copies").join(groups, "node", "left").join(counted, "node", "left")
    named = named.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    return rows.select("id", "key").join(named, "key", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
