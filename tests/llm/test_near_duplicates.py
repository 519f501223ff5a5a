"""SimHash groups against all pairs, and components of edge tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from indicata.llm import components, simhash
from indicata.llm.components import connected_components, local_roots

SCHEMA = "doc_id long, text string, code int, id string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    """Made-up texts: random ones, copies with a changed word, exact copies, and odd ones."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    for text in texts[:20]:
        words = text.split()
        words[rng.randrange(len(words))] = "other"
        texts += [" ".join(words), text.upper()]
    return [*texts, None, "", " \t\n", "one", "One", "two words", "é ß ñ", "long " * 30000]


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i * 3, t, 1, "x") for i, t in enumerate(texts)]
    found = {r["id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    codes = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    assert [found[i * 3]["code"] % 2**64 for i in range(len(texts))] == codes.tolist()
    near = np.bitwise_count(codes[:, None] ^ codes) <= 2
    root = local_roots(len(codes), *np.nonzero(near))
    assert [found[i * 3]["component"] for i in range(len(codes))] == (root * 3).tolist()
    assert len(set(root)) < len(codes) - 20


def test_removal_keeps_the_first_and_all_columns(spark):
    rows = [(5, "a b c d", 1, "x"), (2, "a b c d", 2, "y"), (2, "a b c d", 2, "y"), (None, "a b c d", 3, None), (7, None, 4, "z"), (9, "", 5, "z")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "code", "id"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[3], rows[4]], key=str)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_dense_groups_of_codes(spark):
    """All codes within three bits of one another's centre: many links for each code."""
    rng = np.random.default_rng(5)
    codes = np.unique([int(np.bitwise_or.reduce(1 << rng.integers(0, 62, 3))) for _ in range(1500)])
    links = simhash.near_links(spark.createDataFrame([(int(c),) for c in codes], "code long"), 2)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    near = np.bitwise_count(codes[:, None] ^ codes) <= 2
    root = codes[local_roots(len(codes), *np.nonzero(near))]
    assert [found.get(int(c), int(c)) for c in codes] == root.tolist()


@pytest.mark.parametrize("links_a_task", [200, 1_000_000])
def test_components_of_chains_stars_and_odd_edges(spark, monkeypatch, links_a_task):
    monkeypatch.setattr(components, "LINKS_A_TASK", links_a_task)
    edges = [(i, i + 1) for i in range(100, 180)] + [(7, k) for k in range(300, 900)] + [(5, 5), (None, 3), (6, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long").repartition(7)).collect()}
    assert found == {k: 100 for k in range(100, 181)} | {k: 7 for k in (7, *range(300, 900))}
