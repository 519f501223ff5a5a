"""Each step of the corpus pipeline on a few invented documents."""

from __future__ import annotations

import tempfile
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, sources=("a",)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


def test_good_documents_stay(spark):
    good = ["The river was quiet. We walked home in the evening light.\nNobody spoke for a long time."] * 40
    bad = ["$$$ ### BUY!!! %%%% 0x99 0x99 ||||\n@@@@ ^^^^ &&&& ~~~~"] * 40
    docs, folder = frame(spark, [*good, *bad, None, ""]), tempfile.mkdtemp(prefix="labels-")
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {80, 81} == set(range(40))


def test_later_lines_go_and_lengths_follow(spark):
    cut = corpus_pipeline.cut_repeated_lines(spark, frame(spark, ["a\nb\nc", "a\nb\nc\nd", "a\nb\nc", None]), "").collect()
    assert sorted((r.doc_id, r.text, r.n_chars) for r in cut) == [(0, "a\nb\nc", 5), (1, "d", 1), (3, None, None)]


def test_one_document_of_a_group_stays(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven", "one two three four five six", None, ""]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, frame(spark, texts), "").collect()) == [0, 1, 3]


def test_mixture_keeps_its_order_and_copies_apart(spark):
    docs = frame(spark, [f"word{i} " * 20 for i in range(4000)], ["large"] * 9 + ["small"])
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.collect()]
    times = Counter(ids)
    assert set(times) == set(range(4000)) and {times[i] for i in range(9, 4000, 10)} <= {1, 2} and len(ids) > 4300
    first = {}
    apart = [k - first.setdefault(i, k) for k, i in enumerate(ids)]
    assert min(d for d in apart if d) > 20
    assert corpus_pipeline.mix_sources(spark, docs.where("false"), "").collect() == []
