"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are those of the line and of both
neighbours, and the chain also weighs each pair of neighbouring labels. The
quality of a document is the marginal probability that its lines are good,
weighted by their length.

Only whole documents are labelled. Their lines start with the document's label;
lines of bad documents that the fitted chain takes for good ones are then
relabelled, and the chain is fitted again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.lines import FEATURES, line_features

#: Labelled documents that a fit uses at most; those with the smallest hashed ids.
SAMPLE_DOCS = 3000
STEPS, ROUNDS, RATE, PENALTY = 150, 2, 0.1, 1e-4


def with_neighbours(features: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it in its text (zeros at the ends), and a constant."""
    ends = np.cumsum(per_text)
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[(ends - per_text)[per_text > 0]] = 0
    after[(ends - 1)[per_text > 0]] = 0
    return np.hstack((features, before, after, np.ones((len(features), 1), features.dtype)))


def chain_marginals(scores: np.ndarray, links: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: (probability that each line is good, expected label pairs).

    scores: log-odds of "good" for each line by itself; links: 2 x 2 weights of
    neighbouring labels.
    """
    order = np.argsort(-per_text, kind="stable")
    sizes, starts = per_text[order], (np.cumsum(per_text) - per_text)[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    own = np.column_stack((1 / (1 + np.exp(np.clip(scores, -50, 50))), 1 / (1 + np.exp(-np.clip(scores, -50, 50)))))
    move = np.exp(links - links.max())
    forward, backward = own.copy(), np.ones_like(own)
    for t in range(1, steps):
        at = starts[: active[t]] + t
        a = (forward[at - 1] @ move) * own[at]
        forward[at] = a / a.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = own[at] * backward[at]
        joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        b = ahead @ move.T
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass
class LineModel:
    """Weights of the line features and of neighbouring labels."""

    weights: np.ndarray
    links: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        features, lengths, per_text = line_features(texts)
        good, _ = chain_marginals(with_neighbours(features, per_text) @ self.weights, self.links, per_text)
        text, weight = np.repeat(np.arange(len(per_text)), per_text), lengths + 1.0
        return np.bincount(text, good * weight, len(per_text)) / np.bincount(text, weight, len(per_text))


def fit_chain(features: np.ndarray, per_text: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit the chain to texts labelled 1 (good) or 0 by penalised likelihood, relabelling lines of bad texts in between."""
    x = with_neighbours(features, per_text)
    inner = np.ones(len(x), bool)
    inner[np.cumsum(per_text) - per_text] = False
    text_label = np.repeat(good, per_text)
    labels, values = text_label.astype(int), np.zeros(x.shape[1] + 4)
    for _ in range(ROUNDS if len(x) else 0):
        slow, fast = 0.0, 0.0
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
        for step in range(1, STEPS + 1):
            p, pairs = chain_marginals(x @ values[:-4], values[-4:].reshape(2, 2), per_text)
            slope = np.concatenate(((labels - p) @ x, (seen - pairs).ravel())) / len(x) - PENALTY * values
            slow, fast = 0.9 * slow + 0.1 * slope, 0.99 * fast + 0.01 * slope**2
            values = values + RATE * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)
        labels = np.where(text_label == 1, 1, p > 0.5).astype(int)
    return LineModel(values[:-4], values[-4:].reshape(2, 2))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> LineModel:
    """Fit the model to at most SAMPLE_DOCS labelled documents; the driver receives the features of their lines only.

    Rows without an id, a text or a label of 0 or 1 are left out. Without any
    labelled document the model scores every text 0.5.
    """

    def describe(batches):
        for batch in batches:
            features, _, per_text = line_features(batch.column(0))
            cuts = np.cumsum(per_text)[:-1]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([f.tobytes() for f in np.split(features, cuts)], pa.binary())], ["good", "lines"])

    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("id is not null and good in (0, 1)")
              .orderBy(F.xxhash64("id"), "good").limit(SAMPLE_DOCS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), "id").select("text", "good").mapInArrow(describe, "good int, lines binary").toPandas()
    rows = rows.sort_values(["good", "lines"])
    lines = [np.frombuffer(b, np.float32).reshape(-1, len(FEATURES)) for b in rows["lines"]]
    return fit_chain(np.vstack([np.zeros((0, len(FEATURES)), np.float32), *lines]), np.array([len(f) for f in lines], int), rows["good"].to_numpy(int))


def quality_score(text: Column, model: LineModel) -> Column:
    """Quality of each whole text, from 0 to 1; null and empty texts are scored as one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(texts.slice(i, 512)) for i in range(0, len(texts), 512)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
