"""Removal of repeated lines and passages against plain loops."""

from __future__ import annotations

import random

import pytest

from indicata.llm import line_dedup, passage_dedup

SCHEMA = "doc_id long, text string, at int, id string, gone string"


def made_up_lines(rng):
    return [(i, "\n".join(rng.choice("abcdefg") for _ in range(rng.randint(0, 12))), 1, "x", "y") for i in range(80)]


def cut_lines(rows):
    seen, out = {}, {}
    for i, text in sorted((r[0], r[1]) for r in rows):
        lines, gone = text.split("\n"), set()
        for p in range(len(lines) - 2):
            key = tuple(lines[p : p + 3])
            if not "".join(key):
                continue
            first = seen.setdefault(key, (i, p))
            if first != (i, p):
                gone |= set(range(max(p, first[1] + 3) if first[0] == i else p, p + 3))
        out[i] = "\n".join(x for p, x in enumerate(lines) if p not in gone)
    return out


def test_repeated_lines_equal_a_plain_loop(spark):
    rows = made_up_lines(random.Random(1))
    cut = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["row"]["doc_id"]: r["row"]["text"] for r in cut} == cut_lines(rows)
    assert sum(r["n_removed"] for r in cut) > 0
    assert all(r["row"]["gone"] == "y" and r["row"]["at"] == 1 for r in cut)


def test_odd_texts_keep_their_lines(spark):
    rows = [(1, None, 0, None, None), (2, "", 0, "", ""), (3, "a\nb", 0, "", ""), (4, "a\nb", 0, "", ""), (None, "a\nb\nc", 0, "", ""), (5, "a\nb\nc", 0, "", ""),
            (6, "x\n\n\n\n\ny", 0, "", ""), (7, "z\n\n\n\n\nq", 0, "", ""), (8, "k\nl\nm", 0, "", ""), (8, "k\nl\nm", 0, "", "")]
    cut = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r["row"]) for r in cut), key=str) == sorted(rows, key=str)
    assert all(r["n_removed"] == 0 for r in cut)
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "a\nb\nc", 0, "", ""), (8, "a\nb\nc\nx", 0, "", ""), (8, "p\nq\nr\ns", 0, "", "")]
    cut = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["row"]["doc_id"], r["row"]["text"]) for r in cut) == [(1, "a\nb\nc"), (8, "p\nq\nr\ns"), (8, "x")]


def test_lines_that_most_documents_share(spark):
    """One header holds nearly all windows, so its rows are dealt over many tasks."""
    rows = [(i, f"licence\nof\nall\nown {i}", 0, "", "") for i in range(3000)]
    cut = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).select("row.doc_id", "row.text").collect()
    assert {tuple(r) for r in cut} == {(i, f"own {i}" if i else rows[0][1]) for i in range(3000)}


def cut_passages(rows, window):
    first = {}
    for i, text, *_ in rows:
        words = (text or "").split()
        for p in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[p : p + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text, *_ in rows:
        words = (text or "").split()
        gone = {q for p in range(len(words) - window + 1) if i is not None and first[tuple(words[p : p + window])] < i for q in range(p, p + window)}
        out.append((i, " ".join(w for p, w in enumerate(words) if p not in gone), len(words), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window, crowded", [(50, 20_000), (50, 3), (3, 20_000), (7, 0)])
def test_repeated_passages_equal_a_plain_loop(spark, monkeypatch, window, crowded):
    """With a small limit, phrases with many surroundings take the way by hashes; the result is the same."""
    monkeypatch.setattr(passage_dedup, "CROWDED", crowded)
    rng = random.Random(window)
    shared = [[f"w{rng.randint(0, 9)}" for _ in range(rng.randint(window, 3 * window))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = [f"w{rng.randint(0, 999)}" for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            words[rng.randint(0, len(words)) :] = rng.choice(shared)
        rows.append((i, " \n".join(words), 1, "x", "y"))
    rows += [(90, "same " * 5000, 1, "", ""), (91, "same " * 200, 1, "", ""), (None, rows[3][1], 1, "", ""), (92, None, 1, "", ""), (3, rows[5][1], 1, "", ""), rows[7]]
    cut = passage_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), window=window)
    assert sorted(map(tuple, cut.collect()), key=str) == cut_passages(rows, window)


def test_no_passages(spark):
    assert passage_dedup.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
