"""Conversations, fill-in-the-middle examples and importance resampling against plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from indicata.llm import chat, infilling, queries, resampling

TURNS = "conv_id long, turn int, role string, text string, turns string"
DOCS = "doc_id long, text string, row string, draws int, id string"


def made_up_turns():
    """Invented chat turns; some texts imitate the template's own control strings."""
    rng = random.Random(3)
    parts = ["<turn>", "</turn>", "</turn>\n", "<\\turn>", "<\\/turn>", "<\\\\/turn>", "\\", "<", "/turn>", "hello ", "é日", "\n", "assistant\n", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(parts, k=rng.randint(0, 8))), "x") for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(100, 0, "assistant", None, ""), (101, 0, "user", "no answer", ""), (102, None, "assistant", "late", ""), (102, 3, "user", "early", ""),
             (103, 1, "a%0Ab\n<turn>%", "odd role", ""), (103, 2, None, "no role", ""), (104, 1, "assistant", "twice", ""), (104, 1, "assistant", "twice", "")]
    return rows


def test_every_reply_has_its_own_example(spark):
    rows = made_up_turns()
    rng = random.Random(1)
    shuffled = rng.sample([*rows, (None, 1, "assistant", "nowhere", "")], len(rows) + 1)
    examples = chat.reply_examples(spark.createDataFrame(shuffled, TURNS))
    found = examples.select("*", chat.trained_text().alias("learnt"), chat.read_turns(examples["text"]).alias("turns")).collect()
    expected = []
    for conversation in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] is None, r[1] or 0))]
        for n, (role, text) in enumerate(turns, 1):
            if role == "assistant" or n == len(turns):
                expected.append((conversation, n, turns[:n], text if role == "assistant" else "", n == len(turns)))
    assert sorted((r["conversation"], r["n_turns"], [tuple(t) for t in r["turns"]], r["learnt"], r["whole"]) for r in found) == sorted(expected)
    assert all(r["text"].count("</turn>") == r["text"].count("<turn>") == r["n_turns"] for r in found)
    assert chat.reply_examples(spark.createDataFrame([], TURNS)).collect() == []


def test_conversations_are_read_back_from_their_examples(spark):
    rows = made_up_turns()[:-8]
    read = {r["conv_id"]: r for r in queries.formatted_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    for conversation in {r[0] for r in rows}:
        turns = [r for r in rows if r[0] == conversation]
        learnt = "".join(r[3] for r in turns if r[2] == "assistant")
        row = read.pop(conversation)
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learnt))
        assert row["turns_sha256"] == sha256("".join(f"{r[2]}\n{r[3]}\n" for r in turns).encode()).hexdigest()
        assert row["loss_sha256"] == sha256(learnt.encode()).hexdigest()
    assert not read


def made_up_documents():
    rng = random.Random(5)
    words = ["one", "Two", "three", "é", "日本語", "x" * 70, "9", "a-b", "\n", "  ", "\t", "🙂", "ÀB"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " ", "\n\n", "a", "🙂" * 5000, "long words " * 3000, "y" * 20_000, "has <S> inside", "ends with <", "<<P", "a\0b"]
    return [(i, t, "r", 1, None) for i, t in enumerate(texts)] + [(3, texts[3], "again", 1, ""), (None, "without id " * 9, "", 1, "")]


def draws(seed, i):
    digest = sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


@pytest.mark.parametrize(("unit", "pattern"), [("char", r"(?s)."), ("word", r"(?s)\A[ \t-\r]+|[^ \t-\r]+[ \t-\r]*"), ("line", r"[^\n]*\n|[^\n]+\Z")])
def test_middle_is_cut_at_whole_units(spark, unit, pattern):
    rows = made_up_documents()
    examples = infilling.fill_in_middle(spark.createDataFrame(rows, DOCS), unit)
    found = examples.select("*", infilling.restore_text(examples["row.text"], examples["form"]).alias("restored")).collect()
    assert len(found) == len(rows)
    for r in found:
        i, text = r["row"]["doc_id"], r["restored"]
        assert (i, text) in {(x[0], x[1] or "") for x in rows}
        units, (a, b, c, d) = re.findall(pattern, text), draws(1, i)
        assert "".join(units) == text and r["n_units"] == len(units)
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
            assert (r["form"], r["row"]["text"], r["prefix_chars"], r["middle_chars"]) == ("plain", text, None, None)
        else:
            spm = d % 100 < 20
            assert r["form"] == ("spm" if spm else "psm")
            assert r["row"]["text"] == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
            assert (r["prefix_chars"], r["middle_chars"]) == (len(prefix), len(middle))
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert {r["row"]["row"] for r in found} == {"r", "again", ""}


def test_no_documents_to_cut(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], DOCS)).collect() == []
    with pytest.raises(ValueError, match="unknown unit"):
        infilling.fill_in_middle(spark.createDataFrame([], DOCS), "page")


def test_checksums_of_spans_equal_zlib():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 300_000, dtype=np.uint8)
    sizes = np.concatenate((np.arange(1, 400), [1000, 4096, 70_001, 200_000], rng.integers(1, 70, 60_000)))
    starts = rng.integers(0, len(data) - sizes + 1)
    found = resampling.span_checksums(data, starts, starts + sizes)
    assert found.tolist() == [zlib.crc32(data[a : a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def drawn_by_hand(docs, target, percent):
    source, wanted = (Counter(b for r in rows for b in features(r[1])[1]) for rows in (docs, target))
    s, t = sum(source.values()), sum(wanted.values())
    rows = []
    for i, text, *_ in docs:
        n_words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000)))) for b in buckets)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
        rows.append([i, n_words, len(buckets), weight, score, None])
    fit = sorted((r for r in rows if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(fit[: percent * len(fit) // 100], 1):
        row[5] = rank
    return rows


def test_drawn_documents_equal_a_plain_loop(spark):
    docs, target = made_up_documents(), [(1, "three ONE two", "", 1, ""), (1, None, "", 1, ""), (2, "é 9", "", 1, "")]
    frames = [spark.createDataFrame(rows, DOCS) for rows in (docs, target)]
    found = resampling.target_scores(*frames, percent=30).drop("text_hash").collect()
    assert sorted(map(list, found), key=str) == sorted(drawn_by_hand(docs, target, 30), key=str)
    kept = resampling.resample_to_target(*frames, percent=30)
    assert kept.columns == frames[0].columns
    assert {r["doc_id"] for r in kept.collect()} == {r["id"] for r in found if r["rank"]}


def test_nothing_to_draw_from_or_for(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame(made_up_documents()[:30], DOCS)
    assert resampling.target_scores(none, some).collect() == []
    assert resampling.target_scores(some, none).count() == 30
