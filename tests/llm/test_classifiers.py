"""Quality and language models: held-out accuracy on made-up texts, and odd texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from indicata.llm import language, line_quality

SYLLABLES = {"en": "the ing and th er on".split(), "de": "sch ung der ein ich ß".split(), "fr": "eau que é tion les ou".split()}


def sentence(rng, lang, words=9):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def made_up_documents(seed, count):
    """Made-up documents: (id, text, lang, good); bad ones consist mostly of shouted or decorated lines."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        lang, good = rng.choice(list(SYLLABLES)), rng.random() < 0.6
        lines = [sentence(rng, lang) for _ in range(rng.randint(1, 9))]
        if not good:
            lines = [x if rng.random() < 0.2 and k else rng.choice((x.upper() + "!!", x.replace(" ", "### "))) for k, x in enumerate(lines)]
        rows.append((i, "\n".join(lines), lang, int(good)))
    return rows


SCHEMA = "doc_id long, text string, lang string, quality int"


def test_quality_of_held_out_documents(spark):
    rows = made_up_documents(0, 400)
    frame = spark.createDataFrame(rows, SCHEMA)
    model = line_quality.fit_quality(frame.select("doc_id", "text"), frame.select("doc_id", "quality").where("doc_id < 200"))
    scored = frame.where("doc_id >= 200").select("quality", line_quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert sum((r["score"] >= 0.7) == r["quality"] for r in scored) >= 0.95 * len(scored)


def test_quality_without_labels_and_of_odd_texts(spark):
    odd = spark.createDataFrame([(1, None, "", None), (2, "", "", None), (3, "\n\n", "", None), (4, "a " * 200_000, "", None)], SCHEMA)
    model = line_quality.fit_quality(odd, odd)
    assert [r[0] for r in odd.select(line_quality.quality_score(F.col("text"), model)).collect()] == [0.5] * 4
    assert odd.where("doc_id < 0").select(line_quality.quality_score(F.col("text"), model)).collect() == []


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    sizes, links = np.array([3, 1, 4]), rng.standard_normal((2, 2))
    scores = rng.standard_normal(sizes.sum())
    found, pairs = line_quality.chain_marginals(scores, links, sizes)
    expected, expected_pairs, start = [], np.zeros((2, 2)), 0
    for size in sizes:
        labels = np.array(list(product((0, 1), repeat=size)))
        weight = np.exp(labels @ scores[start : start + size] + sum(links[labels[:, k], labels[:, k + 1]] for k in range(size - 1)))
        weight /= weight.sum()
        expected += (weight @ labels).tolist()
        for k in range(size - 1):
            np.add.at(expected_pairs, (labels[:, k], labels[:, k + 1]), weight)
        start += size
    assert np.allclose(found, expected) and np.allclose(pairs, expected_pairs)


def test_language_of_held_out_documents(spark):
    frame = spark.createDataFrame(made_up_documents(1, 300), SCHEMA)
    model = language.fit_languages(frame.where("doc_id < 150"))
    found = frame.where("doc_id >= 150").select("lang", language.identify_language(F.col("text"), model).alias("found")).collect()
    assert sum(r["lang"] == r["found"]["lang"] for r in found) >= 0.97 * len(found)


def test_language_of_odd_texts(spark):
    frame = spark.createDataFrame(made_up_documents(2, 60), SCHEMA)
    odd = spark.createDataFrame([(1, None, None, 0), (2, "", None, 0), (3, "12 !?", None, 0), (4, "ß", None, 0), (5, "the " * 200_000, None, 0)], SCHEMA)
    model = language.fit_languages(frame.union(odd))
    found = [r[0]["lang"] for r in odd.coalesce(1).select(language.identify_language(F.col("text"), model)).collect()]
    assert found[:3] == ["und"] * 3 and found[4] == "en"
    assert language.fit_languages(odd) is None
    assert odd.select(language.identify_language(F.col("text"), None).alias("x")).select("x.lang").distinct().collect()[0][0] == "und"


def test_codewords_lie_apart():
    for classes in (1, 2, 3, 6, 7, 20):
        codes = language.codewords(classes)
        assert len(codes) == classes and len(np.unique(codes, axis=0)) == classes
        if classes > 2:
            assert min((a != b).sum() for k, a in enumerate(codes) for b in codes[:k]) >= 2


def test_profiles_have_unit_length():
    profile = language.ngram_profile(pa.array(["some text", None, "", "x"]))
    assert np.allclose(np.linalg.norm(profile, axis=1), [1, 0, 0, 1], atol=1e-5)
