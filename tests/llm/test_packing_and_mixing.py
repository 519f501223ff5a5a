"""Packing as an exact round trip, and mixtures against their budgets."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from indicata.llm import mixing, packing

SCHEMA = "doc_id long, text string, source string, epoch int, start long"


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def made_up_documents(count):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdeé, ", k=rng.randint(1, 9))) for _ in range(int(rng.lognormvariate(5, 1)))) for _ in range(count)]
    texts += [None, "", " ", "  two  spaces ", "line\n\nline \n x", "<|endoftext|> it's 12'3", "a\0b c", "x" * 500, "many words " * 20_000,
              " " * 300_000 + "x", "x" + "\n" * 3000, "a" + " \n" * 900 + " b" + " " * 1500 + ".", "\t" * 2000 + "\nc",
              "a  <|endoftext|><|endoftext|>  b", "a" + " " * 1500 + "<|endoftext|>" + " " * 1500 + "b"]
    return [(i, t, f"s{min(int(rng.expovariate(0.7)), 4)}", 1, 1) for i, t in enumerate(texts)]


def test_packed_pieces_restore_every_document(spark, ranks):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    rows = made_up_documents(500)
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).coalesce(2), ranks).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["token_ids"], "<u4").tolist()
        own[p["doc_id"]].append((p["start"], ids))
        sequences[p["sequence_id"]].append((p["offset"], len(ids)))
    for i, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert sum((ids for _, ids in sorted(own[i])), []) == ids, text
        assert [a for a, _ in sorted(own[i])] == [sum(len(x) for _, x in sorted(own[i])[:k]) for k in range(len(own[i]))]
    padding = 0
    for row in sequences.values():
        row.sort()
        assert [a for a, _ in row] == [sum(n for _, n in row[:k]) for k in range(len(row))]
        total = sum(n for _, n in row)
        assert 0 < total <= 2048
        padding += 2048 - total if total & (total - 1) else 0
    assert padding <= 0.03 * 2048 * len(sequences)


def test_no_documents_to_pack(spark, ranks):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), ranks).collect() == []


@pytest.mark.parametrize("window", [1, 2, 100, 129, 1000, 2000, 2048, 5000])
def test_any_window_is_planned_with_combinations(window):
    lengths = np.random.default_rng(window).integers(0, window, 20_000)
    sequences = packing.plan_sequences(lengths, window)
    own = defaultdict(list)
    for row in sequences:
        assert 0 < sum(n for *_, n in row) <= window
        for piece, start, length in row:
            own[piece].append((start, length))
    for piece, length in enumerate(lengths):
        at = 0
        for start, part in sorted(own[piece]):
            assert start == at and part > 0
            at += part
        assert at == length
    assert sum(len(parts) > 1 for parts in own.values()) < 0.2 * len(lengths)  # greedy packing alone cuts more
    assert len(sequences) * window <= 1.02 * lengths.sum() + window


def test_solver_uses_up_an_exact_histogram():
    bins, counts = packing.combinations(packing.BINS)
    wanted = np.zeros(len(bins))
    wanted[[3, 200, 700]] = 40, 7, 12
    found = packing.solve_counts(wanted @ counts)
    assert (found >= 0).all() and np.allclose(found @ counts, wanted @ counts, atol=1e-4)


def test_small_sources_repeat_up_to_the_limit(spark):
    rows = made_up_documents(800) + [(5000, "one more", None, 1, 1), (5001, None, "empty", 1, 1)]
    read = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), repeat_limit=3.0).collect()
    assert {r["row"]["doc_id"] for r in read} == {r[0] for r in rows}
    tokens, once = Counter(), Counter()
    for r in read:
        tokens[r["row"]["source"]] += r["tokens"]
        once[r["row"]["source"]] += r["tokens"] * (r["epoch"] == 1)
    largest = max(once, key=once.get)
    assert tokens[largest] == once[largest]
    assert tokens[None] == 3 * once[None]  # the rarest source meets the limit
    assert all(tokens[s] <= 3 * once[s] for s in once)


def test_exponent_meets_the_target_entropy(spark):
    shares = [0.6, 0.25, 0.1, 0.05]
    frame = spark.createDataFrame([(s,) for s in shares], "share double")
    exponent = mixing.choose_exponent(frame, target_entropy=1.2)
    weights = [s**exponent / sum(t**exponent for t in shares) for s in shares]
    assert abs(-sum(w * math.log(w) for w in weights) - 1.2) < 1e-4
    assert mixing.choose_exponent(frame, target_entropy=0.1) == 1.0
    assert mixing.choose_exponent(frame, target_entropy=5.0) == 0.0
    assert mixing.choose_exponent(frame, repeat_limit=1.0) == 1.0
    with pytest.raises(ValueError):
        mixing.choose_exponent(frame)


def test_budget_and_empty_mixture(spark):
    rows = [(i, "some words here", f"s{i % 2}", 1, 1) for i in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    read = mixing.mix_sources(frame, target_entropy=math.log(2), budget=3000).collect()
    assert abs(sum(r["tokens"] for r in read) - 3000) <= 100
    assert mixing.mix_sources(frame.where("doc_id < 0"), repeat_limit=2.0).collect() == []
