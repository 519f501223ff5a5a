"""Language of a text from error-correcting output codes over character n-grams.

Every language has a codeword of bits. One binary classifier for each bit says,
from the text's hashed n-grams, whether the bit is set. The language whose
codeword agrees best is chosen; a bit counts as much as its classifier was
right about that language in training. A few wrong bits do no harm, and a text
that lies between two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.lines import text_bytes

#: Documents that a fit uses at most, shared equally by the languages; those with the smallest hashed ids.
SAMPLE_DOCS = 1600
BUCKETS = 4096
STEPS, RATE, PENALTY = 150, 0.05, 1e-5
#: Texts whose best language is less probable than this are ambiguous.
CLEAR = 0.6

#: Letters in lower case, every other ASCII character as a space.
FOLDED = np.arange(256, dtype=np.uint32)
FOLDED[:128] = 32
FOLDED[97:123] = FOLDED[65:91] = np.arange(97, 123)


def ngram_profile(texts: pa.Array) -> np.ndarray:
    """(text, bucket) counts of hashed n-grams of two and three bytes, damped and scaled to length 1."""
    data, ends = text_bytes(texts)
    folded = np.concatenate((FOLDED[data], np.full(2, 32, np.uint32)))
    pair = folded[:-2] | folded[1:-1] << 8
    text = np.repeat(np.arange(len(ends), dtype=np.int64) * BUCKETS, np.diff(ends, prepend=0))
    counts = np.zeros(len(ends) * BUCKETS, np.int64)
    seen = pair != 0x2020
    for gram, beyond in ((pair, 1), (pair | folded[2:] << 16, 2)):
        seen[np.maximum(ends - beyond, 0)] = False  # there an n-gram would run into the next text
        counts += np.bincount(text[seen] + ((gram[seen] * np.uint32(0x9E3779B1)) >> 20), minlength=len(counts))
    profile = np.sqrt(counts.reshape(-1, BUCKETS)).astype(np.float32)
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1)


def codewords(classes: int) -> np.ndarray:
    """(class, bit) matrix of 1 and -1: every split of the classes if they are few, else well separated random bits."""
    if classes <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(classes - 1, 0))]
        return np.array([s for s in splits if classes < 2 or -1 in s]).T.reshape(classes, -1)
    random, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(classes)))
    drawn = [random.choice((-1, 1), (classes, bits)) for _ in range(200)]
    return max(drawn, key=lambda m: -np.max(m @ m.T - 2 * bits * np.eye(classes)))


@dataclass
class LanguageModel:
    """Languages, their codewords, the weight of each bit for each language, and the bit classifiers."""

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def predict(self, profile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position of the nearest codeword, its probability) for each text."""
        margins = profile @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([np.logaddexp(0, -margins * code) @ trust for code, trust in zip(self.codes, self.trust)], axis=1)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / odds.sum(axis=1)


def fit_codes(profile: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train one logistic classifier for each bit of the codewords."""
    names = sorted(set(languages))
    codes, own = codewords(len(names)), np.searchsorted(names, languages)
    x = np.hstack((profile, np.ones((len(profile), 1), np.float32)))
    target = codes[own].astype(np.float32)
    weights, slow, fast = np.zeros((x.shape[1], target.shape[1]), np.float32), 0.0, 0.0
    for step in range(1, STEPS + 1):
        wrong = target / (1 + np.exp(np.clip(target * (x @ weights), -50, 50)))
        slope = x.T @ wrong / len(x) - PENALTY * weights
        slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope**2
        weights += (RATE * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    right = (x @ weights) * target > 0
    trust = np.array([right[own == k].mean(axis=0) for k in range(len(names))])
    return LanguageModel(names, codes, trust, weights)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit to at most SAMPLE_DOCS documents with a text and a language; None if there are none."""

    def describe(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                rows = [row.tobytes() for row in ngram_profile(part.column(0))]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(rows, pa.binary())], ["lang", "profile"])

    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    known = known.where("id is not null and text is not null and lang is not null")
    each = SAMPLE_DOCS // max(1, known.select("lang").distinct().count())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.select("id", "lang").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= max(each, 1))
    rows = known.join(F.broadcast(chosen.select("id").distinct()), "id").select("text", "lang").mapInArrow(describe, "lang string, profile binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "profile"])
    return fit_codes(np.stack([np.frombuffer(b, np.float32) for b in rows["profile"]]), rows["lang"].tolist())


def identify_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct (lang, score, ambiguous) of each whole text; ``und`` with score 0 for null, texts without letters, or no model."""
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.predict(ngram_profile(texts.slice(i, 256))) for i in range(0, len(texts), 256)]
        best, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0))
        names = pa.array([model.languages[k] for k in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score.astype(float)), pa.array(score < CLEAR)], ["lang", "score", "ambiguous"])

    return F.when(text.rlike(r"\p{L}"), identify(text)).otherwise(unknown)
